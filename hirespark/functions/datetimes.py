"""Hire-time text parsing.

Hire times are stored as text.  A valid hire time is, with no trimming:

  YYYY-M-D  [ ('T' | ' ') H:M [ :S [ .fraction(1-9 digits) ] ] ]  [ 'Z' | +HH:MM | +HHMM | -HH:MM | -HHMM ]

naming a real calendar date and a time with hour 0-23, minute and second 0-59.
The written wall-clock time counts and the offset is ignored, so the result is
a ``timestamp_ntz``.  Everything here is a built-in Spark expression, so the
parse runs inside whole-stage code generation; invalid text gives null rather
than an error, which keeps ANSI mode from failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Shape of a valid hire time; groups: year, month, day, hour, minute, second,
# fraction, offset hours, offset minutes.  \z anchors at the very end, so a
# trailing newline does not pass.
HIRE_TIME_PATTERN = (
    r"^(\d{4})-(\d{1,2})-(\d{1,2})"
    r"(?:[T ](\d{1,2}):(\d{1,2})(?::(\d{1,2})(?:\.(\d{1,9}))?)?)?"
    r"(?:Z|[+-](\d{2}):?(\d{2}))?\z"
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sql_literal(text: str) -> str:
    """``text`` as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def hire_time_parts(text) -> Column:
    """The nine parts of valid-shaped hire-time text as an array of strings, else null.

    One regular-expression rewrite joins the parts with commas and one split
    separates them, so the parse costs one match per value.
    """
    s = _col(text)
    joined = F.when(s.rlike(HIRE_TIME_PATTERN),
                    F.regexp_replace(s, HIRE_TIME_PATTERN, "$1,$2,$3,$4,$5,$6,$7,$8,$9"))
    return F.split(joined, ",")


def hire_time_from_parts_sql(parts: str) -> str:
    """SQL for the timestamp named by the ``hire_time_parts`` array in column ``parts``.

    The parts are padded into canonical ``yyyy-MM-dd HH:mm:ss.ffffff`` text
    and cast to ``timestamp_ntz``; the cast yields null for a date or time
    that does not exist (February 30, hour 24, second 60).  Year 0 and
    out-of-range offsets are refused here.  Missing time parts are empty
    strings and pad to zero; the fraction is cut to microseconds.
    """
    def part(i: int) -> str:
        return f"try_element_at(`{parts}`, {i})"

    canonical = (f"concat({part(1)}, '-', lpad({part(2)}, 2, '0'), '-', lpad({part(3)}, 2, '0'), ' ', "
                 f"lpad({part(4)}, 2, '0'), ':', lpad({part(5)}, 2, '0'), ':', lpad({part(6)}, 2, '0'), '.', "
                 f"rpad(substring({part(7)}, 1, 6), 6, '0'))")
    ok = (f"try_cast({part(1)} AS INT) >= 1 AND coalesce(try_cast({part(8)} AS INT), 0) < 24 "
          f"AND coalesce(try_cast({part(9)} AS INT), 0) < 60")
    return f"CASE WHEN {ok} THEN try_cast({canonical} AS TIMESTAMP_NTZ) END"


def with_hire_time(df: DataFrame, text, out: str) -> DataFrame:
    """Adds ``out``, the hire time of ``text`` (timestamp_ntz, null when invalid).

    The split parts are computed in their own projection, which the optimizer
    keeps separate because they are referenced several times, so the regular
    expression runs once per row.
    """
    keep = [F.col(f"`{c}`") for c in df.columns]
    parts = df.select(*keep, hire_time_parts(text).alias(f"{out}__parts"))
    return parts.select(*keep, F.expr(hire_time_from_parts_sql(f"{out}__parts")).alias(out))
