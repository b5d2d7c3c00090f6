"""Quarterly and above-mean reports on a small hand-made case, including row order."""

from __future__ import annotations

import pytest

from hirespark.plans import reports

# Made up for the test: five departments (one repeated name, one without
# hires), two jobs, and hires with null and unmatched references.
DEPARTMENTS = [(1, "Sales"), (2, "Legal"), (3, "Support"), (4, "Sales"), (5, "Training")]
JOBS = [(1, "Analyst"), (2, "Engineer")]
HIRES = [
    (1, "Ada", "2021-01-15T09:00:00Z", 1, 1),
    (2, "Ben", "2021-03-31T23:59:59Z", 1, 1),
    (3, "Cy", "2021-04-01T00:00:00Z", 1, 1),
    (4, "Di", "2021-08-10T12:00:00Z", 1, 2),
    (5, "Ed", "2021-12-31T23:59:59Z", 4, 1),
    (6, "Flo", "2021-06-01T08:00:00Z", 2, None),
    (7, "Gus", "2022-01-01T00:00:00Z", 2, 1),
    (8, "Hal", "2022-02-01T00:00:00Z", 2, 1),
    (9, "Ivy", "2021-10-05T10:00:00Z", None, 2),
    (10, "Jo", None, 3, 1),
    (11, "Kit", "2020-05-05T05:00:00Z", 3, 2),
]
HIRE_SCHEMA = "id bigint, name string, datetime string, department_id bigint, job_id bigint"


@pytest.fixture()
def tables(spark):
    d = spark.createDataFrame(DEPARTMENTS, "id bigint, department string")
    j = spark.createDataFrame(JOBS, "id bigint, job string")
    h = spark.createDataFrame(HIRES, HIRE_SCHEMA)
    return h, d, j


def test_quarterly_report_rows_and_order(tables):
    h, d, j = tables
    rows = [tuple(r) for r in reports.hires_by_quarter(h, d, j, 2021, strict=True).collect()]
    assert rows == [
        (None, "Engineer", 0, 0, 0, 1),
        ("Legal", None, 0, 1, 0, 0),
        ("Sales", "Analyst", 2, 1, 0, 1),
        ("Sales", "Engineer", 0, 0, 1, 0),
    ]


def test_quarters_add_up_to_the_years_hires(tables):
    h, d, j = tables
    rows = reports.hires_by_quarter(h, d, j, 2021, strict=False).collect()
    assert sum(r.Q1 + r.Q2 + r.Q3 + r.Q4 for r in rows) == 7  # ids 1-6 and 9


def test_unreadable_date_empties_strict_report_only(spark, tables):
    h, d, j = tables
    # Made-up hire with unreadable date text.
    bad = h.unionByName(spark.createDataFrame([(12, "Lu", "not-a-date", 1, 1)], HIRE_SCHEMA))
    assert reports.hires_by_quarter(bad, d, j, 2021, strict=True).count() == 0
    assert reports.hires_by_quarter(bad, d, j, 2021, strict=False).count() == 4
    with pytest.raises(ValueError):
        reports.assert_readable(bad)
    before = reports.departments_above_mean(h, d, 2021).collect()
    after = reports.departments_above_mean(bad, d, 2021).collect()
    assert before == after


def test_above_mean_scopes(tables):
    h, d, j = tables
    all_years = [tuple(r) for r in reports.departments_above_mean(h, d, 2021, scope="all_years").collect()]
    assert all_years == [(1, "Sales", 4), (2, "Legal", 3)]
    in_year = [tuple(r) for r in reports.departments_above_mean(h, d, 2021, scope="year").collect()]
    assert in_year == [(1, "Sales", 4)]
    assert reports.hires_by_quarter(h, d, j, 2019, strict=False).count() == 0
    assert reports.departments_above_mean(h, d, 2019).count() == 0


def test_year_mean_is_truncated(tables):
    h, d, _ = tables
    row = reports.year_mean_hires(h, d, 2021).first()
    assert (row.year, row.groups, row.mean_hired) == (2021, 4, 1)
    empty = reports.year_mean_hires(h, d, 2019).first()
    assert (empty.groups, empty.mean_hired) == (0, None)


def test_missing_year_is_refused(tables):
    h, d, j = tables
    with pytest.raises(ValueError):
        reports.hires_by_quarter(h, d, j, 0)


def test_folded_names_ignore_case_and_trailing_spaces(spark, tables):
    h, _, j = tables
    d = spark.createDataFrame([(1, "Sales"), (2, "sales "), (3, " Sales")], "id bigint, department string")
    hires = spark.createDataFrame([(1, "a", "2021-01-01", 1, 1), (2, "b", "2021-01-02", 2, 1),
                                   (3, "c", "2021-01-03", 3, 1)], HIRE_SCHEMA)
    rows = {(r.department, r.job): r.Q1 for r in reports.hires_by_quarter(hires, d, j, 2021, strict=False,
                                                                           names="folded").collect()}
    assert rows == {("sales", "analyst"): 2, (" sales", "analyst"): 1}


def test_every_year_report_matches_one_year_runs(tables):
    h, d, _ = tables
    every = {(r.year, r.id, r.hired) for r in reports.departments_above_mean_every_year(h, d).collect()}
    for year in (2020, 2021, 2022):
        one = {(year, r.id, r.hired) for r in reports.departments_above_mean(h, d, year).collect()}
        assert {x for x in every if x[0] == year} == one
