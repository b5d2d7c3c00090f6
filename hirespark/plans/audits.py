"""Data-quality audits of the stored tables.

These find what a relational store would have refused or what later loads
left behind: column-rule breaks, dangling references, unreadable hire times,
rows loaded twice and gaps in identity ids.  All are narrow scans with
partially aggregated group-bys or anti-joins against size-checked broadcasts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirespark.contracts import DEPARTMENTS, HIRED_EMPLOYEES, JOBS
from hirespark.functions.datetimes import with_hire_time
from hirespark.operators.constraints import column_rule_findings, orphan_references
from hirespark.operators.filters import keep_where
from hirespark.operators.joins import key_present
from hirespark.plans.reports import TIMED_HIRES_SQL
from hirespark.sources.batches import spread

PAYLOAD = ["name", "datetime", "department_id", "job_id"]
# Width of the id ranges scanned by one task when looking for gaps.
GAP_BUCKET_BITS = 20


def column_constraint_violations(hires: DataFrame, departments: DataFrame, jobs: DataFrame) -> DataFrame:
    return (column_rule_findings(hires, HIRED_EMPLOYEES)
            .unionByName(column_rule_findings(departments, DEPARTMENTS))
            .unionByName(column_rule_findings(jobs, JOBS)))


def foreign_key_orphans(hires: DataFrame, departments: DataFrame, jobs: DataFrame) -> DataFrame:
    return orphan_references(hires, HIRED_EMPLOYEES, {"departments": departments, "jobs": jobs})


def referential_integrity_report(hires: DataFrame, departments: DataFrame, jobs: DataFrame) -> DataFrame:
    orphans = foreign_key_orphans(hires, departments, jobs)
    return orphans.groupBy("column", "value").agg(F.count(F.lit(1)).alias("hires"))


def datetime_parse_audit(hires: DataFrame) -> DataFrame:
    timed = with_hire_time(hires.where(F.col("datetime").isNotNull()), "datetime", "__t")
    return keep_where(timed, F.col("__t").isNull()).select("id", "datetime")


def iso_datetime_check(hires: DataFrame) -> DataFrame:
    """Each distinct non-null hire-time text, whether it is valid and the date it names.

    Texts are counted first, so the parser runs once per distinct value.
    """
    uses = hires.where(F.col("datetime").isNotNull()).groupBy("datetime").agg(F.count(F.lit(1)).alias("uses"))
    timed = with_hire_time(uses, "datetime", "__t")
    return timed.select("datetime", F.col("__t").isNotNull().alias("valid"), F.to_date("__t").alias("hire_date"), "uses")


def repeated_hire_rows(hires: DataFrame) -> DataFrame:
    """Groups of hires with equal payload (nulls equal) under two or more ids."""
    not_all_null = F.lit(False)
    for c in PAYLOAD:
        not_all_null = not_all_null | F.col(c).isNotNull()
    grouped = hires.where(not_all_null).groupBy(*PAYLOAD).agg(
        F.count(F.lit(1)).alias("copies"), F.min("id").alias("first_id"),
        F.collect_list("id").alias("ids"))
    return grouped.where(F.col("copies") >= 2).withColumn("ids", F.array_sort("ids"))


def hire_id_gaps(hires: DataFrame) -> DataFrame:
    """Runs of missing ids between consecutive stored ids.

    Ids are split into fixed ranges; consecutive ids are compared inside each
    range (bounded work per task), and range edges through a small table with
    one row per non-empty range.
    """
    ids = hires.select(F.col("id").cast("bigint").alias("id")).where(F.col("id").isNotNull())
    ids = ids.withColumn("bucket", F.shiftright("id", GAP_BUCKET_BITS))
    prev = F.lag("id").over(Window.partitionBy("bucket").orderBy("id"))
    inner = ids.withColumn("prev", prev).where(F.col("id") - F.col("prev") > 1) \
        .select((F.col("prev") + 1).alias("gap_start"), (F.col("id") - 1).alias("gap_end"))
    edges = ids.groupBy("bucket").agg(F.min("id").alias("lo"), F.max("id").alias("hi"))
    prev_hi = F.lag("hi").over(Window.orderBy("bucket"))
    across = edges.withColumn("prev_hi", prev_hi).where(F.col("lo") - F.col("prev_hi") > 1) \
        .select((F.col("prev_hi") + 1).alias("gap_start"), (F.col("lo") - 1).alias("gap_end"))
    gaps = inner.unionByName(across)
    return gaps.withColumn("missing", F.col("gap_end") - F.col("gap_start") + 1)


def hires_quality_scorecard(hires: DataFrame, departments: DataFrame, jobs: DataFrame) -> DataFrame:
    """One-row defect profile of the hires table.

    Every counted defect depends only on the four payload columns, so the
    hires are first grouped on them (partially aggregated, one shuffle); the
    hire-time parse and the parent lookups then run once per distinct
    payload, and repeats are each group's rows beyond its first.
    """
    groups = spread(hires).groupBy(*PAYLOAD).agg(F.count(F.lit(1)).alias("n"))
    g = with_hire_time(groups, "datetime", "__t")
    g = key_present(g, departments.select("id"), "department_id", "has_dep")
    g = key_present(g, jobs.select("id"), "job_id", "has_job")

    def rows_where(cond):
        return F.coalesce(F.sum(F.when(cond, F.col("n"))), F.lit(0)).cast("bigint")

    return g.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
        rows_where(F.col("name").isNull()).alias("null_name"),
        rows_where(F.col("datetime").isNull()).alias("null_datetime"),
        rows_where(F.col("department_id").isNull()).alias("null_department"),
        rows_where(F.col("job_id").isNull()).alias("null_job"),
        rows_where(F.col("datetime").isNotNull() & F.col("__t").isNull()).alias("bad_datetime"),
        rows_where(F.col("department_id").isNotNull() & ~F.col("has_dep")).alias("orphan_department"),
        rows_where(F.col("job_id").isNotNull() & ~F.col("has_job")).alias("orphan_job"),
        rows_where(F.length("name") > 255).alias("long_name"),
        F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("repeated"),
    )


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB, over the input tables as views under their own names).

_INT32 = "NOT BETWEEN -2147483648 AND 2147483647"

COLUMN_CONSTRAINT_VIOLATIONS_SQL = f"""
SELECT 'hired_employees' AS table_name, id::BIGINT AS id, 'too_long:name' AS rule FROM hired_employees WHERE length(name) > 255
UNION ALL SELECT 'hired_employees', id, 'out_of_range:id' FROM hired_employees WHERE id {_INT32}
UNION ALL SELECT 'hired_employees', id, 'out_of_range:department_id' FROM hired_employees WHERE department_id {_INT32}
UNION ALL SELECT 'hired_employees', id, 'out_of_range:job_id' FROM hired_employees WHERE job_id {_INT32}
UNION ALL SELECT 'departments', id, 'not_null:department' FROM departments WHERE department IS NULL
UNION ALL SELECT 'departments', id, 'too_long:department' FROM departments WHERE length(department) > 255
UNION ALL SELECT 'departments', id, 'out_of_range:id' FROM departments WHERE id {_INT32}
UNION ALL SELECT 'jobs', id, 'not_null:job' FROM jobs WHERE job IS NULL
UNION ALL SELECT 'jobs', id, 'too_long:job' FROM jobs WHERE length(job) > 255
UNION ALL SELECT 'jobs', id, 'out_of_range:id' FROM jobs WHERE id {_INT32}"""

FOREIGN_KEY_ORPHANS_SQL = """
SELECT h.id::BIGINT AS id, 'department_id' AS "column", h.department_id::BIGINT AS value
FROM hired_employees h
WHERE h.department_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM departments d WHERE d.id = h.department_id)
UNION ALL
SELECT h.id, 'job_id', h.job_id
FROM hired_employees h
WHERE h.job_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM jobs j WHERE j.id = h.job_id)"""

REFERENTIAL_INTEGRITY_REPORT_SQL = f"""WITH orphans AS ({FOREIGN_KEY_ORPHANS_SQL})
SELECT "column", value, count(*)::BIGINT AS hires FROM orphans GROUP BY "column", value"""

DATETIME_PARSE_AUDIT_SQL = f"""WITH {TIMED_HIRES_SQL}
SELECT id, datetime FROM timed WHERE datetime IS NOT NULL AND hire_date IS NULL"""

ISO_DATETIME_CHECK_SQL = f"""WITH {TIMED_HIRES_SQL}
SELECT datetime, any_value(hire_date) IS NOT NULL AS valid, any_value(hire_date) AS hire_date,
       count(*)::BIGINT AS uses
FROM timed WHERE datetime IS NOT NULL GROUP BY datetime"""

REPEATED_HIRE_ROWS_SQL = """
SELECT name, datetime, department_id, job_id, count(*)::BIGINT AS copies, min(id)::BIGINT AS first_id,
       list_sort(list(id::BIGINT)) AS ids
FROM hired_employees
WHERE NOT (name IS NULL AND datetime IS NULL AND department_id IS NULL AND job_id IS NULL)
GROUP BY name, datetime, department_id, job_id
HAVING count(*) >= 2"""

HIRE_ID_GAPS_SQL = """
SELECT (prev + 1)::BIGINT AS gap_start, (id - 1)::BIGINT AS gap_end, (id - prev - 1)::BIGINT AS missing
FROM (SELECT id, lag(id) OVER (ORDER BY id) AS prev
      FROM (SELECT DISTINCT id FROM hired_employees WHERE id IS NOT NULL))
WHERE id - prev > 1"""

HIRES_QUALITY_SCORECARD_SQL = f"""WITH {TIMED_HIRES_SQL}
SELECT count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE name IS NULL)::BIGINT AS null_name,
       count(*) FILTER (WHERE datetime IS NULL)::BIGINT AS null_datetime,
       count(*) FILTER (WHERE department_id IS NULL)::BIGINT AS null_department,
       count(*) FILTER (WHERE job_id IS NULL)::BIGINT AS null_job,
       count(*) FILTER (WHERE datetime IS NOT NULL AND hire_date IS NULL)::BIGINT AS bad_datetime,
       count(*) FILTER (WHERE department_id IS NOT NULL
                        AND department_id NOT IN (SELECT id FROM departments))::BIGINT AS orphan_department,
       count(*) FILTER (WHERE job_id IS NOT NULL AND job_id NOT IN (SELECT id FROM jobs))::BIGINT AS orphan_job,
       count(*) FILTER (WHERE length(name) > 255)::BIGINT AS long_name,
       (SELECT coalesce(sum(c - 1), 0) FROM (SELECT count(*) AS c FROM hired_employees
                                              GROUP BY name, datetime, department_id, job_id))::BIGINT AS repeated
FROM timed"""
