"""Dimension lookups with a size-checked broadcast.

Facts are joined to their dimensions with a left equi-join.  A dimension is
broadcast only after counting that it holds at most ``max_rows`` rows (the
count stops at ``max_rows + 1``, and on Parquet it reads only footers); a
larger dimension falls back to a shuffle join, which adaptive execution can
still turn into a broadcast or split when it sees the real sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirespark.session import materialize

BROADCAST_MAX_ROWS = 200_000


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows; counting stops beyond that."""
    return df.limit(max_rows + 1).count() <= max_rows


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``broadcast(df)`` when df provably has at most ``max_rows`` rows, else df."""
    return F.broadcast(df) if has_at_most(df, max_rows) else df


def lookup(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str,
           columns: dict[str, str], matched_key: str | None = None,
           max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Left-join ``dim`` onto ``fact`` on ``fact_key == dim_key``.

    ``columns`` maps dimension columns to output names.  ``matched_key``, when
    given, names an output column holding the dimension's key for matched rows
    and null otherwise.  The dimension key must be unique.
    """
    key = "__dim_key"
    sel = [F.col(dim_key).alias(key)] + [F.col(c).alias(out) for c, out in columns.items()]
    small = bounded_broadcast(dim.select(*sel), max_rows)
    joined = fact.join(small, fact[fact_key] == small[key], "left")
    if matched_key:
        joined = joined.withColumnRenamed(key, matched_key)
    else:
        joined = joined.drop(key)
    return joined


def key_present(fact: DataFrame, keys: DataFrame, fact_col: str, flag: str,
                max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Add boolean ``flag``: true when the fact's value occurs in the one-column ``keys``.

    Few keys are broadcast.  With many, the facts still do not move: only their
    distinct values meet the keys in a shuffle, and the values found missing,
    usually few, are broadcast instead.
    """
    k, value = "__present_key", F.col(fact_col)
    keys = keys.select(F.col(keys.columns[0]).alias(k)).where(F.col(k).isNotNull()).distinct()
    if has_at_most(keys, max_rows):
        out = fact.join(F.broadcast(keys).withColumn(flag, F.lit(True)), value == F.col(k), "left").drop(k)
        return out.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))
    missing = materialize(fact.select(value.alias("__value")).where("__value is not null").distinct()
                          .join(keys, F.col("__value") == F.col(k), "left_anti"), "missing-keys")
    out = fact.join(bounded_broadcast(missing, max_rows), value == F.col("__value"), "left")
    return out.withColumn(flag, value.isNotNull() & F.col("__value").isNull()).drop("__value")
