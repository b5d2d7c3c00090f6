"""Dense identity ids do not depend on how the rows are partitioned."""

from __future__ import annotations

import random

from hirespark.operators import ids
from hirespark.operators.ids import assign_dense_ids, assign_ids_by_unit, running_total


def test_dense_ids_follow_the_order_for_any_split(spark, monkeypatch):
    rng = random.Random(7)
    rows = [(f"p{rng.randint(0, 5)}", rng.randint(1, 10_000)) for _ in range(3000)]
    rows = list({r: None for r in rows})
    df = spark.createDataFrame(rows, "path string, line_no bigint")
    want = {r: 100 + i + 1 for i, r in enumerate(sorted(rows))}
    for parts in (1, 3, 17):
        monkeypatch.setattr(ids, "ROWS_PER_TASK", 3000 // parts)
        got = assign_dense_ids(df.repartition(parts), ["path", "line_no"], 100).collect()
        assert {(r.path, r.line_no): r.id for r in got} == want


def test_sums_and_ids_are_the_same_in_many_ranges(spark, monkeypatch):
    monkeypatch.setattr(ids, "ROWS_PER_TASK", 7)
    amounts = [random.Random(i).randint(0, 9) for i in range(100)]
    df = spark.createDataFrame(list(enumerate(amounts)), "k bigint, n bigint").repartition(3)
    assert {r.k: r.n_before for r in running_total(df, ["k"], ["n"]).collect()} == \
        {k: sum(amounts[:k]) for k in range(100)}
    assert {r.k: r.id for r in assign_dense_ids(df, ["k"], None).collect()} == {k: k + 1 for k in range(100)}


def test_rows_of_a_unit_follow_its_first_id(spark):
    rows = spark.createDataFrame([(2, 5), (2, 0), (1, 3), (9, 9)], "batch bigint, idx bigint")
    units = spark.createDataFrame([(2, 11), (1, 13)], "batch bigint, first_id bigint")
    assert {(r.batch, r.idx): r.id for r in assign_ids_by_unit(rows, units, "batch", "idx").collect()} == \
        {(2, 0): 11, (2, 5): 12, (1, 3): 13}
