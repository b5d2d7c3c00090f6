"""Hire-time text: which values are valid and which written date they name."""

from __future__ import annotations

import datetime as dt

import pytest

from hirespark.functions.datetimes import with_hire_time

VALID = {
    "2021-07-27T16:02:08Z": dt.datetime(2021, 7, 27, 16, 2, 8),
    "2021-03-31T23:59:59.999Z": dt.datetime(2021, 3, 31, 23, 59, 59, 999000),
    "2021-07-27T16:02:08+0100": dt.datetime(2021, 7, 27, 16, 2, 8),
    "2021-12-31T23:30:00-05:00": dt.datetime(2021, 12, 31, 23, 30),
    "2021-07-27": dt.datetime(2021, 7, 27),
    "2021-07-27 16:02": dt.datetime(2021, 7, 27, 16, 2),
    "2021-7-4T1:2:3Z": dt.datetime(2021, 7, 4, 1, 2, 3),
    "2021-01-01T00:00:00.123456789Z": dt.datetime(2021, 1, 1, 0, 0, 0, 123456),
}
INVALID = ["", "2021", "2021-07", "16:02:08", "2021-02-30T00:00:00Z", " 2021-07-27", "2021-07-27 ",
           "20210727", "20210727T160208", "2021-W30-2", "2021-07-27T24:00:00Z", "2021-07-27T10:00:60Z",
           "2021-07-27\n", "not-a-date", "15/01/2021", "0000-01-01"]


@pytest.fixture(scope="module")
def parsed(spark):
    values = list(VALID) + INVALID + [None]
    df = spark.createDataFrame([(v,) for v in values], "t string")
    return {r.t: r.ts for r in with_hire_time(df, "t", "ts").collect()}


def test_valid_texts_give_their_written_time(parsed):
    for text, want in VALID.items():
        assert parsed[text] == want, text


def test_invalid_texts_give_null(parsed):
    for text in INVALID + [None]:
        assert parsed[text] is None, repr(text)


def test_offset_does_not_move_the_year(parsed):
    assert parsed["2021-12-31T23:30:00-05:00"].year == 2021
