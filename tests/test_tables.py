"""Replacing tables, repeating runs, long quoted text and export times outside UTC."""

from __future__ import annotations

import datetime
import glob
import os

import pytest
from pyspark.sql import functions as F
from hirespark.sources import tables
from hirespark.sources.tables import TableStore


def test_a_failed_replacement_leaves_the_table_and_an_empty_one_empties_it(spark, small_dir, workdir):
    store = TableStore(spark, workdir, base=small_dir)
    before = store.read("jobs").count()
    broken = store.read("jobs").withColumn("job", F.raise_error(F.lit("made up for the test")).cast("string"))
    with pytest.raises(Exception):
        store.replace("jobs", broken, "broken")
    assert store.read("jobs").count() == before > 0
    store.replace("jobs", store.read("jobs").limit(0), "none")
    assert store.read("jobs").count() == 0


def test_a_load_that_dies_changes_nothing_and_its_rerun_equals_one_clean_run(spark, workdir, monkeypatch):
    schema = "id bigint, job string"
    first, more = ([(1, "Analyst"), (2, "Clerk")], schema), ([(3, "Driver")], schema)
    for store, publish in ((TableStore(spark, f"{workdir}/a"), "write_load"), (TableStore(spark, f"{workdir}/b"), "replace")):
        def die(*args):
            raise OSError("made up for the test")

        def jobs():
            return sorted(map(tuple, TableStore(spark, store.root).read("jobs").collect()))

        # Killed before the commit, and while Spark was still writing it or its files.
        with monkeypatch.context() as broken:
            broken.setattr(store, "_publish", die)
            with pytest.raises(OSError):
                getattr(store, publish)("jobs", spark.createDataFrame(*first), "one")
        for folder in ("manifest/commit=1/_temporary/0", "jobs/attempt=dead/_temporary/0"):
            os.makedirs(f"{store.root}/migration_tables/{folder}")
        assert jobs() == []
        getattr(store, publish)("jobs", spark.createDataFrame(*first), "one")
        assert jobs() == first[0]
        with monkeypatch.context() as broken:
            broken.setattr(store, "_publish", die)
            with pytest.raises(OSError):
                getattr(store, publish)("jobs", spark.createDataFrame(*more), "two")
        assert jobs() == first[0]
        getattr(store, publish)("jobs", spark.createDataFrame(*more), "two")
        assert jobs() == (first[0] + more[0] if publish == "write_load" else more[0])


def test_small_loads_are_merged_and_the_last_can_be_repeated(spark, small_dir, workdir, monkeypatch):
    monkeypatch.setattr(tables, "SMALL_LOADS", 3)
    store = TableStore(spark, workdir, base=small_dir)
    base, logs = store.count("jobs"), {"seen": "n bigint"}
    for n in range(9):
        rejects = [("jobs", "u", n, "{}", ["made_up"])]
        for attempt in range(1 + n % 2):   # every other load runs twice
            store.merge_small_loads(logs, keep=f"load-{n}")
            store.commit({"jobs": spark.createDataFrame([(1000 + n, "x")], "id bigint, job string"),
                          "seen": spark.createDataFrame([(n,)], "n bigint"),
                          "rejects": spark.createDataFrame(
                              rejects, "table_name string, unit string, idx bigint, row_data string, reason array<string>")},
                         f"load-{n}")
    assert store.count("jobs") == store.read("jobs").count() == base + 9
    assert sorted(r.n for r in store.read("seen", schema=logs["seen"]).collect()) == list(range(9))
    assert sorted(r.idx for r in store.read("rejects").collect()) == list(range(9))
    assert len(store.loads("jobs")) <= 5
    assert len(glob.glob(f"{workdir}/migration_tables/seen/*")) <= 10
    assert len(glob.glob(f"{workdir}/migration_tables/manifest/*")) <= 10
