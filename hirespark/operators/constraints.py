"""Keys and constraints as DataFrame operations.

Parquet enforces no keys, so each rule a relational table would enforce is an
operator here: column rules (required values, text length, 32-bit range),
primary keys, foreign keys and all-or-nothing gating of load units.  Each is a
narrow projection, a partially aggregated group-by or a join against a
size-checked broadcast of the parent keys.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirespark.contracts import INT32_MAX, INT32_MIN, TableContract
from hirespark.operators.joins import bounded_broadcast, key_present


def out_of_int32(c: Column) -> Column:
    return (c < F.lit(INT32_MIN)) | (c > F.lit(INT32_MAX))


def column_rule_findings(df: DataFrame, contract: TableContract, table_name: str | None = None) -> DataFrame:
    """One row per (table_name, id, rule) broken by a stored row.

    Rules: ``not_null:COL`` for a missing required value (the key excepted),
    ``too_long:COL`` for text over its maximum length (characters), and
    ``out_of_range:COL`` for integer columns outside the 32-bit range.
    """
    rules = []
    for spec in contract.columns:
        c = F.col(spec.name)
        if spec.required and spec.name != contract.key:
            rules.append(F.when(c.isNull(), F.lit(f"not_null:{spec.name}")))
        if spec.max_length:
            rules.append(F.when(F.length(c) > spec.max_length, F.lit(f"too_long:{spec.name}")))
        if spec.dtype.simpleString() in ("bigint", "int"):
            rules.append(F.when(out_of_int32(c), F.lit(f"out_of_range:{spec.name}")))
    found = df.select(
        F.lit(table_name or contract.name).alias("table_name"),
        F.col(contract.key).cast("bigint").alias("id"),
        F.explode(F.array_compact(F.array(*rules))).alias("rule"))
    return found


def orphan_references(df: DataFrame, contract: TableContract, parents: dict[str, DataFrame],
                      key: str | None = None) -> DataFrame:
    """One row per (row key, column, value) whose non-null reference has no parent row."""
    key = key or contract.key
    parts = []
    for column, parent in contract.foreign_keys.items():
        pk = parents[parent].select(F.col("id").alias("__pk"))
        refs = df.where(F.col(column).isNotNull()).select(F.col(key).alias("id"), F.col(column).alias("value"))
        flagged = key_present(refs, pk, "value", "__has_parent")
        parts.append(flagged.where(~F.col("__has_parent"))
                     .select("id", F.lit(column).alias("column"), F.col("value").cast("bigint").alias("value")))
    return reduce(DataFrame.unionByName, parts)


def gate_units(rows: DataFrame, violations: DataFrame, unit: str) -> DataFrame:
    """Rows of units with no violation: one broken row voids its whole unit.

    The voided units (one row each) are broadcast after a size check, so a
    unit holding most of the rows never funnels through one shuffle partition.
    """
    bad = bounded_broadcast(violations.select(unit).distinct())
    return rows.join(bad, unit, "left_anti")
