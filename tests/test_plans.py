"""Plan shape: no Python in the hot path, pushed-down filters, broadcast dimensions."""

from __future__ import annotations

from hirespark import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_use_no_python_and_no_expand(spark, small_dir):
    plan = _plan(jobs.hires_by_quarter_lenient(spark, small_dir))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "Expand" not in plan
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_year_filter_reaches_the_scan(spark, small_dir):
    df = jobs.hires_by_quarter_lenient(spark, small_dir, year=2021)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "StringStartsWith(datetime,2021-)" in plan


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = _plan(jobs.department_total_hires(spark, small_dir))
    assert "ReadSchema: struct<datetime:string,department_id:bigint>" in plan or \
        "struct<datetime:string,department_id:bigint>" in plan


def test_ingest_validation_has_no_python(spark, small_dir):
    plan = _plan(jobs.json_row_validation(spark, small_dir))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
