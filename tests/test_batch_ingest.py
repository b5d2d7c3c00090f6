"""Batch ingest: outcomes per batch, conservation of rows, gating and new ids."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from hirespark.plans import batch_ingest
from hirespark.sources.tables import TableStore, read_input

BATCH_SCHEMA = "batch_id bigint, received_at timestamp_ntz, payload string"


def _hire(name="Ada", dep=1, job=1, when="2021-01-15T09:00:00Z"):
    return {"name": name, "datetime": when, "department_id": dep, "job_id": job}


def _made_up_batches(spark):
    # Made-up request bodies: a clean batch, one with a rejected row, one with
    # an orphan department (voided), a department batch, and a refused body.
    t = dt.datetime(2024, 1, 1)
    payloads = [
        (1, t, {"table_name": "hired_employees", "rows": [_hire(), _hire("Ben")]}),
        (2, t + dt.timedelta(hours=1), {"table_name": "hired_employees", "rows": [_hire("Cy"), {"name": "Di"}]}),
        (3, t + dt.timedelta(hours=2), {"table_name": "hired_employees", "rows": [_hire("Ed", dep=99), _hire("Flo")]}),
        (4, t + dt.timedelta(hours=3), {"table_name": "departments", "rows": [{"department": "Labs"}]}),
        (5, t + dt.timedelta(hours=4), {"table_name": "hired_employees", "rows": [_hire("Gus", dep=3)]}),
        (6, t + dt.timedelta(hours=5), [1, 2]),
    ]
    return spark.createDataFrame([(b, r, json.dumps(p)) for b, r, p in payloads], BATCH_SCHEMA)


def _tables(spark):
    d = spark.createDataFrame([(1, "Sales"), (2, "Legal")], "id bigint, department string")
    j = spark.createDataFrame([(1, "Analyst")], "id bigint, job string")
    h = spark.createDataFrame([(40, "Old", "2020-01-01", 1, 1)],
                              "id bigint, name string, datetime string, department_id bigint, job_id bigint")
    return d, j, h


def test_outcomes_gating_and_ids(spark):
    d, j, h = _tables(spark)
    plan = batch_ingest.plan_ingest(_made_up_batches(spark), d, j, h)
    out = {r.batch_id: (r.status, r.inserted, r.rejected) for r in plan.outcomes.collect()}
    # Batch 5 references department 3, which batch 4 creates (parents load first).
    assert out == {1: ("loaded", 2, 0), 2: ("loaded", 1, 1), 3: ("voided", 0, 0), 4: ("loaded", 1, 0),
                   5: ("loaded", 1, 0), 6: ("refused", 0, 0)}
    gating = [tuple(r) for r in plan.gating.collect()]
    assert gating == [(3, 0, "orphan:department_id", 2)]
    hires = {r.name: r.id for r in plan.new_rows["hired_employees"].collect()}
    assert hires == {"Ada": 41, "Ben": 42, "Cy": 43, "Gus": 44}
    assert [tuple(r) for r in plan.new_rows["departments"].collect()] == [(3, "Labs")]


def test_arrival_order_sees_only_earlier_parents(spark):
    d, j, h = _tables(spark)
    batches = _made_up_batches(spark)
    # Deliver the department batch after the hire batch that needs it.
    late = batches.withColumn("received_at", F.when(F.col("batch_id") == 4, F.lit(dt.datetime(2024, 2, 1)))
                              .otherwise(F.col("received_at")))
    plan = batch_ingest.plan_ingest(late, d, j, h, parents_first=False)
    out = {r.batch_id: r.status for r in plan.outcomes.collect()}
    assert out[5] == "voided" and out[4] == "loaded"


def test_rows_are_conserved_on_real_batches(spark, small_dir):
    b, d, j, h = (read_input(spark, small_dir, n) for n in ("insert_batches", "departments", "jobs", "hired_employees"))
    plan = batch_ingest.plan_ingest(b, d, j, h)
    env = batch_ingest.envelope_check(b)
    passing_rows = env.where(F.col("reason").isNull()).agg(F.sum("n_rows")).first()[0]
    totals = plan.outcomes.agg(F.sum("inserted"), F.sum("rejected")).first()
    voided = plan.gating.agg(F.sum("voided_rows")).first()[0] or 0
    assert totals[0] + totals[1] + voided == passing_rows
    ids = sorted(r.id for r in plan.new_rows["hired_employees"].collect())
    start = h.agg(F.max("id")).first()[0]
    assert ids == list(range(start + 1, start + 1 + len(ids)))


def test_ingest_appends_and_quarantines(spark, workdir):
    d, j, h = _tables(spark)
    store = TableStore(spark, workdir)
    for name, df in (("departments", d), ("jobs", j), ("hired_employees", h)):
        store.seed(name, df)
    out = batch_ingest.run_ingest(_made_up_batches(spark), store, "run-1")
    assert out.count() == 6
    assert store.read("hired_employees").count() == 1 + 4
    assert store.read("departments").count() == 3
    rejects = store.read("rejects")
    assert rejects.count() == 1
    row = rejects.first()
    assert row.table_name == "hired_employees" and row.unit == "2" and row.idx == 1
    assert list(row.reason) == ["missing_keys:datetime,department_id,job_id"]
