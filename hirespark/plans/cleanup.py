"""Undo loads that ran twice.

Departments and jobs with equal names are merged into the one with the smallest
id, hires are pointed at it, and of hires that then agree in every column but
the id only the one with the smallest id stays.  A second run changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirespark.contracts import CONTRACTS, HIRED_EMPLOYEES
from hirespark.operators.joins import lookup


def kept_ids(dimension: DataFrame, name: str) -> DataFrame:
    """For every id whose name also stands under a smaller id, that smaller one (``kept``).  Null names equal nothing."""
    first = dimension.where(F.col(name).isNotNull()).groupBy(name).agg(F.min("id").alias("kept"))
    return dimension.join(first, name).where(F.col("id") > F.col("kept")).groupBy("id").agg(F.min("kept").alias("kept"))


def merged_hires(hires: DataFrame, dropped: dict[str, DataFrame]) -> DataFrame:
    """Hires with dropped parent ids replaced and repeats removed; ``dropped`` has ``kept_ids`` by parent table.

    Hires that are null in every column but the id are no repeats of each other.
    """
    columns = HIRED_EMPLOYEES.insert_columns
    for column, parent in HIRED_EMPLOYEES.foreign_keys.items():
        hires = lookup(hires, dropped[parent], column, "id", {"kept": "__kept"})
        hires = hires.withColumn(column, F.coalesce("__kept", column)).drop("__kept")
    own = F.when(F.coalesce(*[F.col(c).cast("string") for c in columns]).isNull(), F.col("id"))
    return hires.groupBy(*columns, own.alias("__own")).agg(F.min("id").alias("id")).select("id", *columns)


def clean_reruns(store) -> DataFrame:
    """Merge and clean all tables of ``store``, replacing them together; returns the remaining hires."""
    tables = {name: store.read(name) for name in CONTRACTS}
    dropped = {"departments": kept_ids(tables["departments"], "department"), "jobs": kept_ids(tables["jobs"], "job")}
    cleaned = {name: tables[name].join(ids, "id", "left_anti") for name, ids in dropped.items()}
    store.replace_all(cleaned | {"hired_employees": merged_hires(tables["hired_employees"], dropped)}, "cleanup")
    return store.read("hired_employees")


# Reference SQL (DuckDB): hires that remain after a cleanup of repeated loads.
REMAINING_HIRES_SQL = """
WITH d AS (SELECT id, coalesce(min(id) OVER (PARTITION BY department), id) AS kept FROM departments),
j AS (SELECT id, coalesce(min(id) OVER (PARTITION BY job), id) AS kept FROM jobs),
pointed AS (
  SELECT h.id, h.name, h.datetime, coalesce(d.kept, h.department_id) AS department_id, coalesce(j.kept, h.job_id) AS job_id
  FROM hired_employees h LEFT JOIN d ON d.id = h.department_id LEFT JOIN j ON j.id = h.job_id
)
SELECT * FROM pointed
QUALIFY row_number() OVER (PARTITION BY name, datetime, department_id, job_id ORDER BY id) = 1
        OR coalesce(name, datetime, department_id::VARCHAR, job_id::VARCHAR) IS NULL"""
