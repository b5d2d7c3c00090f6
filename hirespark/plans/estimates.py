"""Approximate answers from compact, mergeable summaries.

Each estimate is built from per-task summaries that merge before the shuffle,
so a hot department costs one small summary per task rather than its rows:
HyperLogLog++ for distinct names, the Greenwald-Khanna quantile summary for
hire-date quartiles, and a count-min sketch (with frequent-item candidates)
for the heaviest department and job pairs.  The batch sample is drawn by a
seeded hash of the batch id, so it does not depend on how batches are split.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirespark.functions.datetimes import with_hire_time
from hirespark.operators.filters import keep_where
from hirespark.plans import batch_ingest

# Relative standard deviation of the distinct-count sketch; a 5% error bound
# is then five standard deviations.
DISTINCT_RSD = 0.01
# Quantile summary accuracy: rank error at most n / 10000.
QUANTILE_ACCURACY = 10_000


def approx_distinct_names(hires: DataFrame) -> DataFrame:
    return hires.groupBy("department_id").agg(
        F.approx_count_distinct("name", DISTINCT_RSD).alias("names"), F.count(F.lit(1)).alias("hires"))


def approx_hire_time_quartiles(hires: DataFrame) -> DataFrame:
    timed = keep_where(with_hire_time(hires.select("department_id", "datetime"), "datetime", "t"), F.col("t").isNotNull())
    q = F.percentile_approx("t", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    return timed.groupBy("department_id").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "department_id", "n", F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75"))


def _pair_key(dept: Column, job: Column) -> Column:
    """Text key of a (department_id, job_id) pair; null is its own value."""
    return F.concat(F.coalesce(dept.cast("string"), F.lit("-")), F.lit("|"), F.coalesce(job.cast("string"), F.lit("-")))


def _cells(key: Column, depth: int, width: int) -> Column:
    """The sketch cell (row, bucket) of ``key`` in each of ``depth`` rows."""
    return F.array(*[F.struct(F.lit(r).alias("r"), F.pmod(F.xxhash64(key, F.lit(r * 7919 + 17)), F.lit(width)).alias("b"))
                     for r in range(depth)])


def approx_hires_by_pair(hires: DataFrame, share: float = 0.001, depth: int = 5) -> DataFrame:
    """Pairs estimated to hold at least ``share`` of all hires, with count-min estimates.

    The sketch has ``depth`` rows of ``4e/share`` counters, so each estimate
    is at least the true count and exceeds it by more than ``share`` of all
    rows with probability at most (1/4e)^depth.  Candidate pairs come from
    Spark's frequent-items summary (Karp-Schenker-Papadimitriou), which keeps
    every pair above the support and at most 1/support pairs in all, so only
    a bounded list of keys ever reaches the driver.
    """
    width = int(math.ceil(4 * math.e / share))
    keyed = hires.select(_pair_key(F.col("department_id"), F.col("job_id")).alias("k"))
    sketch = keyed.select(F.explode(_cells(F.col("k"), depth, width)).alias("c")) \
        .groupBy(F.col("c.r").alias("r"), F.col("c.b").alias("b")).agg(F.count(F.lit(1)).alias("cnt"))
    total = hires.agg(F.count(F.lit(1))).scalar()
    items = keyed.stat.freqItems(["k"], support=share).first()[0] or []
    spark = hires.sparkSession
    cand = spark.createDataFrame([(k,) for k in items], "k string")
    est = cand.select("k", F.explode(_cells(F.col("k"), depth, width)).alias("c")) \
        .join(F.broadcast(sketch), (F.col("c.r") == F.col("r")) & (F.col("c.b") == F.col("b"))) \
        .groupBy("k").agg(F.min("cnt").alias("est"))
    parts = F.split(F.col("k"), r"\|")
    return est.where(F.col("est") >= F.lit(share) * total).select(
        F.when(parts[0] != "-", parts[0]).cast("bigint").alias("department_id"),
        F.when(parts[1] != "-", parts[1]).cast("bigint").alias("job_id"), "est")


def _t975(df: Column) -> Column:
    """Two-sided 95% Student t quantile for ``df`` degrees of freedom (Cornish-Fisher expansion)."""
    z = 1.959963984540054
    d = df.cast("double")
    g1 = (z ** 3 + z) / 4
    g2 = (5 * z ** 5 + 16 * z ** 3 + 3 * z) / 96
    g3 = (3 * z ** 7 + 19 * z ** 5 + 17 * z ** 3 - 15 * z) / 384
    g4 = (79 * z ** 9 + 776 * z ** 7 + 1482 * z ** 5 - 1920 * z ** 3 - 945 * z) / 92160
    approx = F.lit(z) + g1 / d + g2 / (d * d) + g3 / F.pow(d, 3) + g4 / F.pow(d, 4)
    # Exact values where the expansion is loose.
    return F.when(df == 1, 12.706).when(df == 2, 4.303).when(df == 3, 3.182).otherwise(approx)


def sampled_reject_rate(batches: DataFrame, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Rejected share of insert rows per table from a seeded sample of batches.

    Each batch is kept when a seeded hash of its id falls below ``fraction``.
    Rows are clustered in batches, so the interval comes from the ratio
    estimator's between-batch variance with a Student t quantile; it is
    widened to cover the Wilson score interval of the pooled rows, which keeps
    it honest when few batches or no rejects are sampled.
    """
    u = F.pmod(F.xxhash64(F.col("batch_id"), F.lit(seed)), F.lit(1 << 52)) / F.lit(float(1 << 52))
    sampled = batches.where(u < F.lit(fraction))
    entries = batch_ingest.validated_entries(sampled)
    per_batch = entries.groupBy("table_name", "batch_id").agg(
        F.count(F.lit(1)).alias("x"), F.count_if(F.size("reasons") > 0).alias("y"))
    stats = per_batch.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("n"), F.sum("x").alias("sx"), F.sum("y").alias("sy"),
        F.sum(F.col("x") * F.col("x")).alias("sxx"), F.sum(F.col("y") * F.col("y")).alias("syy"),
        F.sum(F.col("x") * F.col("y")).alias("sxy"))
    r = F.col("sy") / F.col("sx")
    n = F.col("n")
    resid = F.col("syy") - 2 * r * F.col("sxy") + r * r * F.col("sxx")
    s2 = F.when(n > 1, resid / (n - 1))
    xbar = F.col("sx") / n
    se = F.sqrt(F.greatest(F.lit(0.0), (1 - F.lit(fraction)) * s2 / n)) / xbar
    t = _t975(F.greatest(n - 1, F.lit(1)))
    z = 1.959963984540054
    m = F.col("sx").cast("double")
    center = (r + z * z / (2 * m)) / (1 + z * z / m)
    half = z * F.sqrt(r * (1 - r) / m + z * z / (4 * m * m)) / (1 + z * z / m)
    low = F.least(F.coalesce(r - t * se, F.lit(0.0)), center - half)
    high = F.greatest(F.coalesce(r + t * se, F.lit(1.0)), center + half)
    return stats.select("table_name", F.col("sx").cast("bigint").alias("sampled_rows"),
                        F.col("sy").cast("bigint").alias("rejected_rows"), r.alias("rate"),
                        F.greatest(F.lit(0.0), low).alias("low"), F.least(F.lit(1.0), high).alias("high"))
