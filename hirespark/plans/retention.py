"""Remove the names of people hired before a date from every place that keeps them.

Names stand in the hires table, in landing files, in the bodies of insert
batches and in backups.  All four are written anew in one commit, with
``removed`` in place of each name that is due; every other character stays.  A
second run finds nothing to do.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from hirespark.contracts import HIRED_EMPLOYEES
from hirespark.functions.csv_fields import csv_fields, is_null_token
from hirespark.functions.datetimes import with_hire_time
from hirespark.functions.json_text import replace_field, replace_in_rows
from hirespark.functions.json_types import with_type_names
from hirespark.operators.filters import keep_where
from hirespark.operators.validation import field
from hirespark.sources.batches import spread
from hirespark.sources.landing import path_matches

REMOVED = "removed"
REPORT_SCHEMA = "place STRING, hires BIGINT, records BIGINT, unreadable BIGINT"

# A CSV field with whatever follows its closing quote.
_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+")?+[^,]*+'


def with_due(df: DataFrame, name: Column, hired: Column, before: date) -> DataFrame:
    """Add ``due``: whether ``name`` must go, as its hire time is valid and written with a date before ``before``."""
    columns = [F.col(f"`{c}`") for c in df.columns]
    timed = with_hire_time(df.select(*columns, name.alias("__name"), hired.alias("__hired")), "__hired", "__time")
    due = (F.col("__name") != REMOVED) & (F.to_date("__time") < F.lit(before))
    return timed.select(*columns, F.coalesce(due, F.lit(False)).alias("due"))


def _hires(hires: DataFrame, before: date) -> DataFrame:
    return with_due(hires, F.col("name"), F.col("datetime"), before) \
        .withColumn("name", F.when(F.col("due"), F.lit(REMOVED)).otherwise(F.col("name"))).withColumn("due", F.col("due").cast("int"))


def _landing_lines(lines: DataFrame, before: date) -> DataFrame:
    def value(i: int) -> Column:
        text = F.try_element_at("__fields", F.lit(i))
        return F.when(path_matches(F.col("path"), HIRED_EMPLOYEES.name) & ~is_null_token(text), text)

    judged = with_due(lines.withColumn("__fields", csv_fields("line")), value(2), value(3), before)
    line = F.when(F.col("due"), F.regexp_replace("line", f"^({_FIELD},){_FIELD}", f"$1{REMOVED}")).otherwise(F.col("line"))
    return judged.select(*[line.alias(c) if c == "line" else c for c in lines.columns], F.col("due").cast("int").alias("due"))


def _insert_batches(batches: DataFrame, before: date) -> DataFrame:
    """Batches with equal bodies have equal rows due, so bodies are matched by their digest."""
    parsed = spread(batches).withColumn("__doc", F.try_parse_json("payload")).withColumn("__digest", F.sha2("payload", 256))
    table = F.try_variant_get(field(F.col("__doc"), "table_name"), "$", "string")
    entries = keep_where(parsed.select("__digest", "__doc", table.alias("__table")), F.col("__table") == HIRED_EMPLOYEES.name) \
        .select("__digest", F.posexplode(F.try_variant_get("__doc", "$.rows", "array<variant>")).alias("idx", "entry"))
    typed = with_type_names(entries, {"__n": field(F.col("entry"), "name"), "__d": field(F.col("entry"), "datetime")})

    def text(key: str) -> Column:
        both = (F.col("__n") == "str") & (F.col("__d") == "str")
        return F.when(both, F.try_variant_get("entry", f"$.{key}", "string"))

    due = keep_where(with_due(typed, text("name"), text("datetime"), before), F.col("due"))
    places = due.groupBy(F.col("__digest").alias("__of")).agg(F.collect_set("idx").alias("__places"))
    found = parsed.select(*batches.columns, "__digest", F.col("__doc").isNull().cast("int").alias("unreadable")) \
        .join(places, F.col("__digest") == F.col("__of"), "left")
    mended = replace_in_rows("name", REMOVED)(F.when(F.col("__of").isNotNull(), F.col("payload")), F.col("__places"))
    payload = F.coalesce(mended, F.col("payload"))
    return found.select(*[payload.alias(c) if c == "payload" else c for c in batches.columns], "unreadable",
                        F.when(F.col("__of").isNotNull(), F.size("__places")).otherwise(0).alias("due"))


def _snapshot_records(records: DataFrame, before: date) -> DataFrame:
    parsed = records.withColumn("__doc", F.when(F.col("table_name") == HIRED_EMPLOYEES.name, F.try_parse_json("record")))
    typed = with_type_names(parsed, {"__n": field(F.col("__doc"), "name")})
    name = F.when(F.col("__n") == "str", F.try_variant_get("__doc", "$.name", "string"))
    judged = with_due(typed, name, F.try_variant_get("__doc", "$.datetime", "string"), before)
    record = F.coalesce(replace_field("name", REMOVED)(F.when(F.col("due"), F.col("record"))), F.col("record"))
    return judged.select(*[record.alias(c) if c == "record" else c for c in records.columns], F.col("due").cast("int").alias("due"))


def remove_names(store, tables: dict[str, DataFrame], before: date, run_id: str = "name-retention") -> DataFrame:
    """Write the four ``tables`` anew into ``store`` without the names that are due; one report row for each.

    ``hires`` counts names removed, ``records`` the rows that changed, and
    ``unreadable`` batches that are not valid JSON and stay as they are.
    """
    rewrite = {"hired_employees": _hires, "landing_lines": _landing_lines, "insert_batches": _insert_batches,
               "snapshot_records": _snapshot_records}
    counts, written = {}, {}
    for place, df in tables.items():
        counts[place] = Observation()
        new = rewrite[place](df, before)
        if "unreadable" not in new.columns:
            new = new.withColumn("unreadable", F.lit(0))
        written[place] = new.observe(
            counts[place], F.coalesce(F.sum("due"), F.lit(0)).alias("hires"), F.count_if(F.col("due") > 0).alias("records"),
            F.coalesce(F.sum("unreadable"), F.lit(0)).alias("unreadable")).select(df.columns)
    store.commit(written, run_id, restarts=True)
    return store.spark.createDataFrame(
        [(place, c.get["hires"], c.get["records"], c.get["unreadable"]) for place, c in counts.items()], REPORT_SCHEMA)
