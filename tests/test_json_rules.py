"""Envelope verdicts and row reasons for JSON insert batches."""

from __future__ import annotations

import json

import pytest

from hirespark.plans import batch_ingest

BASE = {"name": "Ada", "datetime": "2021-01-15T09:00:00Z", "department_id": 1, "job_id": 1}


def _batch(batch_id, payload_text):
    import datetime as dt
    return (batch_id, dt.datetime(2024, 1, 1, 0, 0, batch_id % 60), payload_text)


def _reasons(spark, rows, table="hired_employees"):
    text = json.dumps({"table_name": table, "rows": rows})
    df = spark.createDataFrame([_batch(1, text)], "batch_id bigint, received_at timestamp_ntz, payload string")
    got = {r.idx: list(r.reasons) for r in batch_ingest.json_row_validation(df).collect()}
    return [got.get(i, []) for i in range(len(rows))]


def _with(**changes):
    row = dict(BASE)
    for k, v in changes.items():
        if v is KeyError:
            row.pop(k)
        else:
            row[k] = v
    return row


def test_row_reasons_in_order(spark):
    # Made-up insert rows, each changing one thing in a valid row.
    name_renamed = {("Name" if k == "name" else k): v for k, v in BASE.items()}
    cases = [
        (BASE, []),
        (_with(name=""), []),
        (_with(job_id=True), []),
        ([1], ["not_object:list"]),
        (_with(name=KeyError, job_id=KeyError), ["missing_keys:job_id,name"]),
        (_with(id=7), ["extra_keys:id"]),
        (name_renamed, ["missing_keys:name", "extra_keys:Name"]),
        (_with(job_id="1"), ["wrong_type:job_id:str"]),
        (_with(name=None), ["wrong_type:name:null"]),
        (_with(datetime=5), ["wrong_type:datetime:int", "bad_format:datetime"]),
        (_with(datetime="15/01/2021"), ["bad_format:datetime"]),
        (_with(job_id=999), []),
        (_with(job_id=3000000000), []),
        ("text", ["not_object:str"]),
        (None, ["not_object:null"]),
    ]
    got = _reasons(spark, [c[0] for c in cases])
    assert got == [c[1] for c in cases]


@pytest.mark.parametrize("number,reasons", [
    ("1.0", [["wrong_type:job_id:float"]]),
    ("12345678901234567890.0", [["wrong_type:job_id:float"]]),
    ("12345678901234567890", []),
])
def test_float_ids_are_wrong_type(spark, number, reasons):
    text = ('{"table_name": "hired_employees", "rows": [{"name": "Ada", "datetime": "2021-01-15", '
            f'"department_id": 1, "job_id": {number}}}]}}')
    df = spark.createDataFrame([_batch(1, text)], "batch_id bigint, received_at timestamp_ntz, payload string")
    rows = batch_ingest.json_row_validation(df).collect()
    assert [list(r.reasons) for r in rows] == reasons


def test_jobs_rows_are_type_checked(spark):
    assert _reasons(spark, [{"job": 5}, {"job": "Analyst"}], table="jobs") == [["wrong_type:job:int"], []]


@pytest.mark.parametrize("payload,reason", [
    ('[1, 2]', "not_object"),
    ('{"rows": [{"job": "a"}]}', "missing_table_name"),
    ('{"table_name": "", "rows": [{"job": "a"}]}', "missing_table_name"),
    ('{"table_name": "jobs", "rows": []}', "empty_rows"),
    ('{"table_name": "jobs"}', "empty_rows"),
    ('{"table_name": "jobs", "rows": {"a": 1}}', "rows_not_list"),
    ('{"table_name": "Jobs", "rows": [{"job": "a"}]}', "unknown_table"),
    ('{"table_name": "jobs", "rows": [{"job": "a"}', "invalid_json"),
    ('{"table_name": "jobs", "table_name": "jobs", "rows": [{"job": "a"}]}', "invalid_json"),
    ('{"table_name": "jobs", "rows": [{"job": "a"}]}', None),
])
def test_envelope_reasons(spark, payload, reason):
    df = spark.createDataFrame([_batch(1, payload)], "batch_id bigint, received_at timestamp_ntz, payload string")
    assert batch_ingest.envelope_check(df).first().reason == reason


def test_batch_size_limit(spark):
    ok = json.dumps({"table_name": "jobs", "rows": [{"job": "a"}] * 1000})
    big = json.dumps({"table_name": "jobs", "rows": [{"job": "a"}] * 1001})
    df = spark.createDataFrame([_batch(1, ok), _batch(2, big)], "batch_id bigint, received_at timestamp_ntz, payload string")
    got = {r.batch_id: (r.reason, r.n_rows) for r in batch_ingest.envelope_check(df).collect()}
    assert got == {1: (None, 1000), 2: ("too_many_rows", 1001)}
