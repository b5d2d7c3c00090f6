"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirespark.session import materialize

TASK_EDGES = 1_000_000    # joined at once within a task


def smallest_reachable(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All nodes of some edges in order, and the smallest node that each reaches over them."""
    nodes, ends = np.unique(np.concatenate([low, high]), return_inverse=True)
    a, b = np.split(ends, 2)
    root = np.arange(len(nodes))
    while True:
        a, b = root[a], root[b]
        apart = a != b
        a, b = a[apart], b[apart]
        if not len(a):
            return nodes, nodes[root]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root = root[root]


def _stars(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edges that join the same nodes as the given ones, each from the smallest node of a group to another."""
    held, size = [], 0

    def joined() -> pa.RecordBatch:
        nodes, root = smallest_reachable(*(np.concatenate(c) for c in zip(*held)))
        return pa.RecordBatch.from_arrays([pa.array(root[root < nodes]), pa.array(nodes[root < nodes])], names=["low", "high"])

    for batch in batches:
        held.append((batch.column("low").to_numpy(), batch.column("high").to_numpy()))
        size += batch.num_rows
        if size >= TASK_EDGES:
            yield joined()
            held, size = [], 0
    if held:
        yield joined()


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable node of every node in ``edges`` (a, b): columns node, component.

    First each task joins up to ``TASK_EDGES`` edges at a time into stars, groups
    whose nodes all hang on the smallest.  If there are more edges, rounds over
    all stars follow.  Each round points the larger neighbours of a node, then its
    smaller ones, to the smallest node nearby, until every component is one star.
    Each round is written to the shared checkpoint folder, so a lost executor
    costs no more than one round.  Null ends and loops are ignored.
    """
    edges = edges.select(F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high")).where(
        "a is not null and b is not null and a <> b").distinct()
    edges = materialize(edges, "component-edges")
    tasks = edges.count() // TASK_EDGES + 1
    edges = materialize(edges.coalesce(tasks).mapInArrow(_stars, "low long, high long"), "component-edges")
    state = None
    while tasks > 1:
        found = edges.agg(F.count("*"), F.sum(F.xxhash64("low", "high").cast("decimal(38,0)"))).first()
        if found == state:
            break
        state = found
        both = edges.select(F.col("low").alias("node"), F.col("high").alias("other")).unionAll(
            edges.select(F.col("high").alias("node"), F.col("low").alias("other")))
        nearest = both.groupBy("node").agg(F.least("node", F.min("other")).alias("nearest"))
        large = both.where("other > node").join(nearest, "node").selectExpr("nearest low", "other high")
        nearest = large.groupBy("high").agg(F.min("low").alias("nearest"))
        small = large.join(nearest, "high")
        edges = materialize(small.selectExpr("nearest low", "low high").unionAll(small.selectExpr("nearest low", "high"))
                            .where("low < high").distinct(), "component-edges")
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
        edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())
