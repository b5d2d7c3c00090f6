"""Approximate answers stay within their stated bounds of the exact answers."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from hirespark.functions.datetimes import with_hire_time
from hirespark.plans import estimates
from hirespark.sources.tables import read_input


def test_distinct_names_within_five_percent(spark, small_dir):
    h = read_input(spark, small_dir, "hired_employees")
    exact = {r.department_id: (r.n, r.c) for r in
             h.groupBy("department_id").agg(F.count_distinct("name").alias("n"), F.count("*").alias("c")).collect()}
    for r in estimates.approx_distinct_names(h).collect():
        n, c = exact[r.department_id]
        assert abs(r.names - n) <= 0.05 * n + 1e-9, r
        assert r.hires == c


def test_quartiles_within_one_percent_of_rank(spark, small_dir):
    h = read_input(spark, small_dir, "hired_employees")
    timed = with_hire_time(h, "datetime", "t").where(F.col("t").isNotNull())
    values = {}
    for r in timed.select("department_id", "t").collect():
        values.setdefault(r.department_id, []).append(r.t)
    for r in estimates.approx_hire_time_quartiles(h).collect():
        xs = sorted(values[r.department_id])
        n = len(xs)
        assert r.n == n
        for q, got in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            lo = sum(1 for x in xs if x < got)
            hi = sum(1 for x in xs if x <= got)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (r.department_id, q)


def test_pair_estimates_bounded_and_complete(spark):
    rng = random.Random(3)
    # Made-up skewed pairs: one pair holds a third of all rows.
    rows = [(7, 1)] * 20000 + [(rng.choice([None, 1, 2, 3, 4, 5]), rng.choice([None, 1, 2, 3])) for _ in range(30000)] \
        + [(rng.randint(100, 5000), rng.randint(100, 500)) for _ in range(10000)]
    df = spark.createDataFrame(rows, "department_id bigint, job_id bigint")
    total = len(rows)
    exact = {}
    for k in rows:
        exact[k] = exact.get(k, 0) + 1
    got = {(r.department_id, r.job_id): r.est for r in estimates.approx_hires_by_pair(df).collect()}
    for k, est in got.items():
        assert exact[k] <= est <= exact[k] + 0.001 * total, k
    for k, c in exact.items():
        if c >= 0.002 * total:
            assert k in got, k


def test_sampled_interval_covers_the_exact_rate(spark, small_dir):
    from hirespark.plans import batch_ingest
    b = read_input(spark, small_dir.replace("sf0.001", "sf0.01"), "insert_batches")
    v = batch_ingest.validated_entries(b)
    exact = {r.table_name: r.rate for r in
             v.groupBy("table_name").agg((F.count_if(F.size("reasons") > 0) / F.count("*")).alias("rate")).collect()}
    covered = tried = 0
    for seed in range(12):
        for r in estimates.sampled_reject_rate(b, 0.5, seed).collect():
            tried += 1
            covered += r.low <= exact[r.table_name] <= r.high
    assert tried and covered / tried >= 0.9
