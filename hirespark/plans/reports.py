"""Workforce reports over hires, departments and jobs.

Every report reads hire times with one parser (``hire_time``): the written
date counts and the offset is ignored.  Dimensions are joined with a
size-checked broadcast, so the fact is scanned once, filtered and partially
aggregated before the only shuffle.  Quarter counts use ``count_if`` per
quarter: hire ids are unique, so this equals a distinct count of ids without
the extra expand-and-shuffle a distinct aggregate needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirespark.functions.datetimes import with_hire_time
from hirespark.operators.filters import keep_where
from hirespark.sources.batches import spread
from hirespark.operators.joins import bounded_broadcast, lookup

QUARTERS = ("Q1", "Q2", "Q3", "Q4")


def require_year(year) -> int:
    if year is None or int(year) == 0:
        raise ValueError("year is required and must not be 0")
    return int(year)


def fold_name(c: Column) -> Column:
    """Name compared ignoring case and trailing spaces: lower case, trailing spaces removed."""
    return F.lower(F.rtrim(c))


def timed_hires(hires: DataFrame, year: int | None = None) -> DataFrame:
    """Hires with a valid hire time: id, department_id, job_id, hired_at.

    With ``year``, only hires whose written date falls in that year; a prefix
    test on the text is added first, which Parquet can evaluate at the scan.
    """
    h = spread(hires)
    if year is not None:
        h = h.where(F.col("datetime").startswith(f"{year:04d}-"))
    h = with_hire_time(h.select("id", "department_id", "job_id", "datetime"), "datetime", "hired_at").drop("datetime")
    ok = F.col("hired_at").isNotNull()
    if year is not None:
        ok = ok & (F.year("hired_at") == F.lit(year))
    return keep_where(h, ok)


def with_department(df: DataFrame, departments: DataFrame) -> DataFrame:
    return lookup(df, departments, "department_id", "id", {"department": "department"},
                  matched_key="dept_id")


def with_job(df: DataFrame, jobs: DataFrame) -> DataFrame:
    return lookup(df, jobs, "job_id", "id", {"job": "job"}, matched_key="matched_job_id")


def quarter_counts(df: DataFrame, keys: list) -> DataFrame:
    q = F.quarter("hired_at")
    return df.groupBy(*keys).agg(*[F.count_if(q == i + 1).alias(name) for i, name in enumerate(QUARTERS)])


def unreadable_dates(hires: DataFrame) -> DataFrame:
    timed = with_hire_time(hires.where(F.col("datetime").isNotNull()), "datetime", "__t")
    return keep_where(timed, F.col("__t").isNull()).drop("__t")


def _empty_when_any(df: DataFrame, blockers: DataFrame) -> DataFrame:
    """``df`` when ``blockers`` is empty, otherwise no rows (one lazy plan)."""
    flag = blockers.select(F.lit(1).alias("__any")).limit(1)
    return df.withColumn("__any", F.lit(1)).join(F.broadcast(flag), "__any", "left_anti").drop("__any")


def hires_by_quarter(hires: DataFrame, departments: DataFrame, jobs: DataFrame, year: int,
                     strict: bool = True, names: str = "exact") -> DataFrame:
    """Hires per department and job name in each quarter of ``year``.

    ``strict`` returns no rows when any stored non-null hire time is
    unreadable (``assert_readable`` raises instead); the lenient form skips
    those hires.  ``names="folded"`` groups names ignoring case and trailing
    spaces; ``names="ids"`` groups by the matched department and job ids.
    """
    year = require_year(year)
    h = with_job(with_department(timed_hires(hires, year), departments), jobs)
    if names == "ids":
        out = quarter_counts(h, [F.col("dept_id").alias("department_id"), "department",
                                 F.col("matched_job_id").alias("job_id"), "job"])
        order = ["department_id", "job_id"]
    else:
        if names == "folded":
            h = h.withColumn("department", fold_name(F.col("department"))).withColumn("job", fold_name(F.col("job")))
        out = quarter_counts(h, ["department", "job"])
        order = ["department", "job"]
    if strict:
        out = _empty_when_any(out, unreadable_dates(hires))
    return out.orderBy(*[F.asc_nulls_first(c) for c in order])


def assert_readable(hires: DataFrame) -> None:
    """Raise when any stored non-null hire time cannot be read."""
    bad = unreadable_dates(hires).select("id", "datetime").limit(1).collect()
    if bad:
        raise ValueError(f"unreadable hire time {bad[0]['datetime']!r} (hire {bad[0]['id']})")


def hires_by_quarter_all_years(hires: DataFrame, departments: DataFrame, jobs: DataFrame) -> DataFrame:
    h = with_job(with_department(timed_hires(hires), departments), jobs)
    return quarter_counts(h, [F.year("hired_at").alias("year"), "department", "job"])


def yearly_department_counts(hires: DataFrame, departments: DataFrame) -> DataFrame:
    """Hires per (department id, name, written year); unmatched departments form one null group."""
    h = with_department(timed_hires(hires), departments)
    return h.groupBy(F.col("dept_id").cast("bigint").alias("id"), "department",
                     F.year("hired_at").alias("year_hired")).agg(F.count(F.lit(1)).alias("hired"))


def department_totals(hires: DataFrame, departments: DataFrame) -> DataFrame:
    h = with_department(timed_hires(hires), departments)
    return h.groupBy(F.col("dept_id").cast("bigint").alias("id"), "department") \
        .agg(F.count(F.lit(1)).alias("hired"))


def _mean_of(counts: DataFrame) -> Column:
    n = F.count(F.lit(1))
    return F.when(n > 0, F.expr("sum(hired) div count(1)")).cast("bigint")


def year_mean_hires(hires: DataFrame, departments: DataFrame, year: int) -> DataFrame:
    year = require_year(year)
    yearly = yearly_department_counts(hires, departments).where(F.col("year_hired") == year)
    return yearly.agg(F.lit(year).alias("year"), F.count(F.lit(1)).alias("groups"),
                      _mean_of(yearly).alias("mean_hired"))


def departments_above_mean(hires: DataFrame, departments: DataFrame, year: int,
                           scope: str = "all_years") -> DataFrame:
    """Departments whose hires exceed the mean hires per department in ``year``.

    ``scope="all_years"`` compares all-years totals with the year's mean;
    ``scope="year"`` compares the year's own counts.  The mean is truncated;
    since counts are integers this never changes which groups pass.
    """
    year = require_year(year)
    h = with_department(timed_hires(hires), departments)
    # One pass over the hires: per department group, all-years and in-year counts.
    in_year = F.year("hired_at") == F.lit(year)
    groups = h.groupBy(F.col("dept_id").cast("bigint").alias("id"), "department").agg(
        F.count(F.lit(1)).alias("total"), F.count_if(in_year).alias("in_year"))
    # The mean runs over the aggregated groups (at most one row per department
    # plus the unmatched group), so a window over all of them is small.
    hiring = F.when(F.col("in_year") > 0, F.col("in_year"))
    everyone = Window.partitionBy()
    n = F.count(hiring).over(everyone)
    mean = F.when(n > 0, F.sum(hiring).over(everyone) / n)
    counted = F.col("in_year") if scope == "year" else F.col("total")
    # hired > trunc(mean) exactly when hired > mean, since hired is an integer.
    out = groups.select("id", "department", counted.cast("bigint").alias("hired"), mean.alias("__mean"))
    return out.where(F.col("hired") > F.floor("__mean")).drop("__mean") \
        .orderBy(F.desc("hired"), F.asc_nulls_first("id"))


def departments_above_mean_every_year(hires: DataFrame, departments: DataFrame) -> DataFrame:
    """The all-years above-mean report for every year with hires, in one pass."""
    yearly = yearly_department_counts(hires, departments)
    means = yearly.groupBy(F.col("year_hired").alias("year")).agg(_mean_of(yearly).alias("mean"))
    totals = yearly.groupBy("id", "department").agg(F.sum("hired").cast("bigint").alias("hired"))
    # One row per year: at most one row per calendar year, checked before broadcasting.
    means = bounded_broadcast(means, 10_000)
    return totals.join(means, totals["hired"] > means["mean"], "inner") \
        .select("year", "id", "department", "hired")


def hires_by_year_and_job(hires: DataFrame, jobs: DataFrame) -> DataFrame:
    h = with_job(timed_hires(hires), jobs)
    counts = h.groupBy(F.year("hired_at").alias("year"), F.col("matched_job_id").cast("bigint").alias("job_id"),
                       "job").agg(F.count(F.lit(1)).alias("hired"))
    # The window runs over the aggregated rows (one per year and job).
    year_total = F.sum("hired").over(Window.partitionBy("year"))
    return counts.withColumn("share", F.col("hired") / year_total)


def department_hiring_trend(hires: DataFrame, departments: DataFrame,
                            first_year: int = 2015, last_year: int = 2024) -> DataFrame:
    """Hires per department and year over a year range, with the change from the year before."""
    yearly = yearly_department_counts(hires, departments)
    groups = yearly.select("id", "department").distinct()
    grid = groups.select("id", "department",
                         F.explode(F.sequence(F.lit(first_year), F.lit(last_year))).alias("year"))
    y = yearly.select(F.col("id").alias("y_id"), F.col("department").alias("y_dep"),
                      F.col("year_hired").alias("y_year"), "hired")
    cond = (grid["id"].eqNullSafe(y["y_id"]) & grid["department"].eqNullSafe(y["y_dep"])
            & (grid["year"] == y["y_year"]))
    filled = grid.join(y, cond, "left").select("id", "department", "year",
                                               F.coalesce("hired", F.lit(0)).cast("bigint").alias("hired"))
    prev = F.lag("hired").over(Window.partitionBy("id", "department").orderBy("year"))
    return filled.withColumn("prev_hired", prev).withColumn("change", F.col("hired") - F.col("prev_hired"))


def department_name_collisions(departments: DataFrame, jobs: DataFrame) -> DataFrame:
    """Names held by two or more ids, exactly (folded false) and ignoring case and trailing spaces."""
    parts = []
    for table, df, col in (("departments", departments, "department"), ("jobs", jobs, "job")):
        named = df.select(F.col("id").cast("bigint").alias("id"), F.col(col).alias("name"))
        exact = (named.groupBy("name").agg(F.array_sort(F.collect_set("id")).alias("ids"))
                 .where(F.size("ids") >= 2)
                 .select(F.lit(table).alias("table_name"), "name", F.lit(False).alias("folded"), "ids"))
        folded = (named.where(F.col("name").isNotNull())
                  .groupBy(fold_name(F.col("name")).alias("name"))
                  .agg(F.array_sort(F.collect_set("id")).alias("ids"),
                       F.count_distinct(F.col("name")).alias("spellings"))
                  .where((F.size("ids") >= 2) & (F.col("spellings") >= 2))
                  .select(F.lit(table).alias("table_name"), "name", F.lit(True).alias("folded"), "ids"))
        parts += [exact, folded]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB, over the input tables as views under their own names) stating
# what the report jobs return for the default year; the tests compare each job with it.

_HIRE_TIME_RE = (r"(\d{4})-(\d{1,2})-(\d{1,2})(?:[T ](\d{1,2}):(\d{1,2})(?::(\d{1,2})(?:\.(\d{1,9}))?)?)?"
                 r"(?:Z|[+-](\d{2}):?(\d{2}))?")


def _part(i: int) -> str:
    return f"TRY_CAST(regexp_extract(datetime, '^{_HIRE_TIME_RE}$', {i}) AS INTEGER)"


# Hires with their hire date when the text is a valid hire time (else null).
TIMED_HIRES_SQL = f"""
parts AS (
  SELECT *, regexp_full_match(datetime, '{_HIRE_TIME_RE}') AS shape,
         {_part(1)} AS y, {_part(2)} AS mo, {_part(3)} AS d, {_part(4)} AS hh, {_part(5)} AS mi,
         {_part(6)} AS ss, {_part(8)} AS oh, {_part(9)} AS om
  FROM hired_employees
),
timed AS (
  SELECT id, name, datetime, department_id, job_id,
         CASE WHEN shape AND y >= 1 AND coalesce(hh, 0) < 24 AND coalesce(mi, 0) < 60
                   AND coalesce(ss, 0) < 60 AND coalesce(oh, 0) < 24 AND coalesce(om, 0) < 60
              THEN TRY_CAST(printf('%04d-%02d-%02d', y, mo, d) AS DATE) END AS hire_date
  FROM parts
)"""

_QUARTERS_SQL = ", ".join(f"count(*) FILTER (WHERE quarter(t.hire_date) = {i})::BIGINT AS Q{i}" for i in range(1, 5))

_NAMED_SQL = """FROM timed t
LEFT JOIN departments d ON d.id = t.department_id
LEFT JOIN jobs j ON j.id = t.job_id"""

HIRES_BY_QUARTER_LENIENT_SQL = f"""WITH {TIMED_HIRES_SQL}
SELECT d.department, j.job, {_QUARTERS_SQL}
{_NAMED_SQL}
WHERE year(t.hire_date) = 2021
GROUP BY d.department, j.job
ORDER BY d.department NULLS FIRST, j.job NULLS FIRST"""

HIRES_BY_QUARTER_STRICT_SQL = f"""WITH {TIMED_HIRES_SQL}
SELECT d.department, j.job, {_QUARTERS_SQL}
{_NAMED_SQL}
WHERE year(t.hire_date) = 2021
  AND NOT EXISTS (SELECT 1 FROM timed b WHERE b.datetime IS NOT NULL AND b.hire_date IS NULL)
GROUP BY d.department, j.job
ORDER BY d.department NULLS FIRST, j.job NULLS FIRST"""

HIRES_BY_QUARTER_BY_ID_SQL = f"""WITH {TIMED_HIRES_SQL}
SELECT d.id::BIGINT AS department_id, d.department, j.id::BIGINT AS job_id, j.job, {_QUARTERS_SQL}
{_NAMED_SQL}
WHERE year(t.hire_date) = 2021
GROUP BY d.id, d.department, j.id, j.job"""

HIRES_BY_QUARTER_FOLDED_SQL = f"""WITH {TIMED_HIRES_SQL}
SELECT lower(rtrim(d.department)) AS department, lower(rtrim(j.job)) AS job, {_QUARTERS_SQL}
{_NAMED_SQL}
WHERE year(t.hire_date) = 2021
GROUP BY lower(rtrim(d.department)), lower(rtrim(j.job))
ORDER BY 1 NULLS FIRST, 2 NULLS FIRST"""

HIRES_BY_QUARTER_ALL_YEARS_SQL = f"""WITH {TIMED_HIRES_SQL}
SELECT year(t.hire_date)::INTEGER AS year, d.department, j.job, {_QUARTERS_SQL}
{_NAMED_SQL}
WHERE t.hire_date IS NOT NULL
GROUP BY year(t.hire_date), d.department, j.job"""

_YEARLY_SQL = f"""{TIMED_HIRES_SQL},
yearly AS (
  SELECT d.id::BIGINT AS id, d.department, year(t.hire_date)::INTEGER AS year_hired,
         count(DISTINCT t.id)::BIGINT AS hired
  FROM timed t LEFT JOIN departments d ON d.id = t.department_id
  WHERE t.hire_date IS NOT NULL
  GROUP BY d.id, d.department, year(t.hire_date)
)"""

YEARLY_DEPARTMENT_COUNTS_SQL = f"""WITH {_YEARLY_SQL}
SELECT id, department, year_hired, hired FROM yearly"""

DEPARTMENT_TOTAL_HIRES_SQL = f"""WITH {_YEARLY_SQL}
SELECT id, department, sum(hired)::BIGINT AS hired FROM yearly GROUP BY id, department"""

YEAR_MEAN_HIRES_SQL = f"""WITH {_YEARLY_SQL}
SELECT 2021::INTEGER AS year, count(*)::BIGINT AS groups,
       CASE WHEN count(*) > 0 THEN (sum(hired) // count(*))::BIGINT END AS mean_hired
FROM yearly WHERE year_hired = 2021"""

DEPARTMENTS_ABOVE_MEAN_SQL = f"""WITH {_YEARLY_SQL}
SELECT id, department, sum(hired)::BIGINT AS hired
FROM yearly
GROUP BY id, department
HAVING sum(hired) > (SELECT sum(hired) // count(*) FROM yearly WHERE year_hired = 2021)
ORDER BY hired DESC, id NULLS FIRST"""

DEPARTMENTS_ABOVE_MEAN_IN_YEAR_SQL = f"""WITH {_YEARLY_SQL}
SELECT id, department, hired
FROM yearly
WHERE year_hired = 2021
  AND hired > (SELECT sum(hired) // count(*) FROM yearly WHERE year_hired = 2021)
ORDER BY hired DESC, id NULLS FIRST"""

DEPARTMENTS_ABOVE_MEAN_EVERY_YEAR_SQL = f"""WITH {_YEARLY_SQL},
means AS (SELECT year_hired AS year, sum(hired) // count(*) AS m FROM yearly GROUP BY year_hired),
totals AS (SELECT id, department, sum(hired)::BIGINT AS hired FROM yearly GROUP BY id, department)
SELECT means.year::INTEGER AS year, totals.id, totals.department, totals.hired
FROM totals JOIN means ON totals.hired > means.m"""

HIRES_BY_YEAR_AND_JOB_SQL = f"""WITH {TIMED_HIRES_SQL},
counts AS (
  SELECT year(t.hire_date)::INTEGER AS year, j.id::BIGINT AS job_id, j.job, count(*)::BIGINT AS hired
  FROM timed t LEFT JOIN jobs j ON j.id = t.job_id
  WHERE t.hire_date IS NOT NULL
  GROUP BY year(t.hire_date), j.id, j.job
)
SELECT year, job_id, job, hired, hired::DOUBLE / sum(hired) OVER (PARTITION BY year) AS share FROM counts"""

DEPARTMENT_HIRING_TREND_SQL = f"""WITH {_YEARLY_SQL},
groups AS (SELECT DISTINCT id, department FROM yearly),
grid AS (SELECT g.id, g.department, y.range::INTEGER AS year FROM groups g, range(2015, 2025) y),
filled AS (
  SELECT g.id, g.department, g.year, coalesce(y.hired, 0)::BIGINT AS hired
  FROM grid g LEFT JOIN yearly y
    ON g.id IS NOT DISTINCT FROM y.id AND g.department IS NOT DISTINCT FROM y.department
   AND g.year = y.year_hired
)
SELECT id, department, year, hired,
       lag(hired) OVER (PARTITION BY id, department ORDER BY year) AS prev_hired,
       hired - lag(hired) OVER (PARTITION BY id, department ORDER BY year) AS change
FROM filled"""

DEPARTMENT_NAME_COLLISIONS_SQL = """
SELECT 'departments' AS table_name, department AS name, false AS folded,
       list_sort(list(DISTINCT id::BIGINT)) AS ids
FROM departments GROUP BY department HAVING count(DISTINCT id) >= 2
UNION ALL
SELECT 'departments', lower(rtrim(department)), true, list_sort(list(DISTINCT id::BIGINT))
FROM departments WHERE department IS NOT NULL
GROUP BY lower(rtrim(department)) HAVING count(DISTINCT id) >= 2 AND count(DISTINCT department) >= 2
UNION ALL
SELECT 'jobs', job, false, list_sort(list(DISTINCT id::BIGINT))
FROM jobs GROUP BY job HAVING count(DISTINCT id) >= 2
UNION ALL
SELECT 'jobs', lower(rtrim(job)), true, list_sort(list(DISTINCT id::BIGINT))
FROM jobs WHERE job IS NOT NULL
GROUP BY lower(rtrim(job)) HAVING count(DISTINCT id) >= 2 AND count(DISTINCT job) >= 2"""
