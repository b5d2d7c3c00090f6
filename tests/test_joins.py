"""Looking up keys gives the same flags whether the keys are few or too many to broadcast."""

from __future__ import annotations

from hirespark.operators.joins import key_present


def test_flags_do_not_depend_on_the_number_of_keys(spark):
    facts = spark.createDataFrame([(i, v) for i, v in enumerate([1, 1, 2, 7, None, 9, 7])], "n int, ref bigint")
    keys = spark.createDataFrame([(1,), (2,), (2,), (None,), (5,)], "id bigint")
    want = {0: True, 1: True, 2: True, 3: False, 4: False, 5: False, 6: False}
    for limit in (100, 1, 0):
        assert {r.n: r.found for r in key_present(facts, keys, "ref", "found", max_rows=limit).collect()} == want
