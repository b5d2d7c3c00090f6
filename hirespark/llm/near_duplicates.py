"""Near-duplicate documents: groups linked by a word-shingle similarity of 0.8 or more.

1. Each text becomes the set of its distinct shingles of a given number of words,
   hashed by one function.  Texts with the same words are one node from here on.
2. A node's sketch is its ``SKETCH`` smallest hashes.  Inverted lists hold the
   nodes that share a run of consecutive sketch values.  Similar sets share
   many such runs; at a similarity of 0.8 the chance to share none is below
   one in a million.
3. Each list compares its nodes with its first one.  The similarity of two sets
   is estimated from their sketches, and nodes with a fair estimate form a
   neighbourhood.  Where a list still holds several neighbourhoods, its first
   node says nothing about the others, so these are compared with each other.
4. Within a neighbourhood full sets are compared, and only links that join two
   groups are passed on.  A neighbourhood too large for one task is cut into
   blocks, and every two blocks meet in a task of their own, so memory stays
   bounded and no link is lost.

Null and empty texts have no shingles and stay alone.  Documents without an id
are compared by exact words only.  Repeated rows each get a row, with equal
results.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirespark.llm.components import connected_components
from hirespark.llm.text_batches import TextSlice, Words, distinct, mix, signed, text_slices, word_windows, words_of
from hirespark.session import materialize

SHINGLE = 4             # words, unless another number is asked for
SIMILAR = (80, 100)     # intersection over union that links two documents
SKETCH = 64             # retained hashes
FAIR = 0.5              # estimated similarity that makes two nodes neighbours
BLOCK = 1_500_000       # shingles of one block
LISTED = 4_000          # nodes of a block of inverted lists


def shingle_sets(words: Words, shingle: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each document; with fewer words, the whole sequence is one shingle."""
    hashes, at = word_windows(words, shingle)
    hashes, cuts = signed(hashes), np.searchsorted(at, words.first)
    for i, n in enumerate(words.counts):
        if n >= shingle:
            yield distinct(hashes[cuts[i]: cuts[i + 1]])
        else:
            yield signed(sequence_hash(words, i)[None]) if n else np.zeros(0, np.int64)


def sequence_hash(words: Words, i: int) -> np.uint64:
    """Hash of all words of document ``i`` in order."""
    own = words.hashes[words.first[i]: words.first[i + 1]]
    place = mix(np.arange(1, len(own) + 1, dtype=np.uint64))
    return mix(np.add.reduce(own * (place | np.uint64(1)), keepdims=True) + np.uint64(len(own)))[0]


def sketches(docs: DataFrame, shingle: int) -> DataFrame:
    """doc_id, set size, node (hash of the word sequence, null without words) and sketch of every text."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in text_slices(batches):
            words = words_of(piece)
            sets = list(shingle_sets(words, shingle))
            nodes = np.array([sequence_hash(words, i) for i in range(len(sets))], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [piece.rows.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array(signed(nodes), mask=words.counts == 0),
                 pa.array([s[:SKETCH] for s in sets], pa.list_(pa.int64()))],
                names=["doc_id", "n_shingles", "node", "sketch"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(
        run, "doc_id long, n_shingles long, node long, sketch array<long>")


def run_keys(nodes: DataFrame) -> DataFrame:
    """One row for each run of consecutive sketch values: key, node.

    Runs have four values, or two in sets of up to 20, of which any two similar
    ones share a run; sizes on both sides of the border get both.
    """
    def runs(n: int):
        values = ", ".join(f"sketch[i + {j}]" for j in range(n))
        return f"transform(sequence(0, size(sketch) - {n}), i -> xxhash64({n}, {values}))"

    keys = F.expr(f"""case when n_shingles = 1 then {runs(1)} when n_shingles < 16 then {runs(2)}
                      when n_shingles <= 20 then concat({runs(2)}, {runs(4)}) else {runs(4)} end""")
    return nodes.select("node", F.explode(keys).alias("key"))


def shared_lists(nodes: DataFrame) -> DataFrame:
    """Inverted lists of two or more nodes: key, node, and ``a``, the first node of the list."""
    keys = run_keys(nodes)
    first = keys.groupBy("key").agg(F.min("node").alias("a"), F.max("node").alias("last")).where("a < last").drop("last")
    return keys.join(first, "key")


def near_first(nodes: DataFrame, lists: DataFrame) -> DataFrame:
    """Pairs (a, b) of the first node of a list and another, with a fair estimated similarity."""
    pairs = lists.where("node <> a").select("a", F.col("node").alias("b")).distinct()
    for side in ("a", "b"):
        pairs = pairs.join(nodes.select(F.col("node").alias(side), F.col("sketch").alias(f"sketch_{side}")), side)
    union = f"slice(array_sort(array_union(sketch_a, sketch_b)), 1, {SKETCH})"
    both = f"array_intersect({union}, array_intersect(sketch_a, sketch_b))"
    return pairs.where(f"size({both}) >= {FAIR} * size({union})").select("a", "b")


def in_blocks(members: DataFrame, group: str, blocks: Column) -> DataFrame:
    """``members`` with the blocks ``low`` and ``high`` in which each node meets all others of its group.

    ``blocks`` aggregates a group to its number of blocks.
    """
    mine = F.pmod(F.xxhash64("node"), F.col("blocks"))
    others = F.expr("if(blocks = 1, array(0L), array_except(sequence(0L, blocks - 1), array(mine)))")
    return members.join(members.groupBy(group).agg(blocks.alias("blocks")), group).withColumn("mine", mine).withColumn(
        "other", F.explode(others)).withColumn("low", F.least("mine", "other")).withColumn(
        "high", F.greatest("mine", "other")).drop("blocks", "mine", "other")


def link_sketches(nodes: np.ndarray, group: np.ndarray, size: np.ndarray,
                  sketches: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links that join the groups of nodes which may be similar, judged by their sketches.

    Up to the smaller of two sketches' last values both sets are known, and all
    of a set that fits its sketch.  Members of the largest group need no turn of
    their own: every pair that can join groups has an end outside of it.
    """
    kept, links = np.array([len(s) for s in sketches]), []
    values, owner = np.concatenate(sketches), np.repeat(np.arange(len(sketches)), kept)
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    most = np.iinfo(np.int64).max
    table = np.full((len(sketches), SKETCH), most)
    for row, s in zip(table, sketches):
        row[: len(s)] = s
    whole = size <= SKETCH
    last = np.where(whole, most, table[:, -1])
    _, group, counts = np.unique(group, return_inverse=True, return_counts=True)
    for i in np.flatnonzero(group != counts.argmax()):
        low, high = np.searchsorted(values, sketches[i]), np.searchsorted(values, sketches[i], "right")
        n = high - low
        other, shared = np.unique(owner[np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())], return_counts=True)
        least, largest = np.minimum(size[other], size[i]), np.maximum(size[other], size[i])
        fits = (group[other] != group[i]) & (SIMILAR[1] * least >= SIMILAR[0] * largest)
        other, shared = other[fits], shared[fits]
        known = np.minimum(last[other], last[i])
        union = np.searchsorted(sketches[i], known, "right") + np.minimum(
            (table[other] <= known[:, None]).sum(axis=1), kept[other]) - shared
        near = np.where(whole[other] & whole[i], SIMILAR[1] * shared >= SIMILAR[0] * union, shared >= FAIR * union)
        for j in other[near]:
            if group[j] != group[i]:
                links.append((nodes[i], nodes[j]))
                group[group == group[j]] = group[i]
    return links


def _link_lists(lists: pa.Table) -> pa.Table:
    lists = lists.combine_chunks()
    nodes, at = np.unique(lists["node"].to_numpy(), return_index=True)
    lists = lists.take(pa.array(at))
    sketches = [np.array(s, np.int64) for s in lists["sketch"].to_pylist()]
    return link_table(link_sketches(nodes, lists["component"].to_numpy(), lists["n_shingles"].to_numpy(), sketches))


def link_table(links: list[tuple[int, int]]) -> pa.Table:
    """Links as columns a and b."""
    return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})


def neighbourhoods(nodes: DataFrame) -> DataFrame:
    """Component of every node that may be similar to another: all such pairs on one inverted list are joined."""
    lists = materialize(shared_lists(nodes), "inverted-lists")
    near = connected_components(near_first(nodes, lists))
    placed = lists.drop("a").join(near, "node", "left").withColumn("component", F.coalesce("component", "node"))
    # Lists of the same nodes are compared once.
    mixed = placed.groupBy("key").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("n"),
        F.expr("bit_xor(xxhash64(node))").alias("x"), F.expr("bit_xor(xxhash64(node, 1))").alias("y")).where(
        "low < high").groupBy("n", "x", "y").agg(F.min("key").alias("key")).select("key")
    mixed = materialize(placed.join(mixed, "key"), "mixed-lists")
    parts = mixed.count() // LISTED + 1
    blocks = in_blocks(mixed, "key", F.ceil(F.count("*") / LISTED))
    part = F.pmod(F.xxhash64("key", "low", "high"), F.lit(parts)).alias("part")
    links = blocks.select(part, "node", "component").distinct().join(
        nodes.select("node", "n_shingles", "sketch"), "node").groupBy("part").applyInArrow(_link_lists, "a long, b long")
    return connected_components(near.selectExpr("component a", "node b").unionAll(links))


def link_sets(nodes: np.ndarray, sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links between similar sets that join all groups among them; full sets are compared.

    A set's overlaps with all others are counted at once from the sorted
    hashes of all sets.  Once the sets not yet compared belong to one group, no
    comparison among them can join anything.
    """
    values, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    size, group, links = np.array([len(s) for s in sets]), np.arange(len(sets)), []
    waiting = np.ones(len(sets), bool)
    while True:
        left = np.flatnonzero(waiting)
        names, counts = np.unique(group[left], return_counts=True)
        if len(names) < 2:
            return links
        i = left[np.argmax(group[left] != names[counts.argmax()])]
        waiting[i] = False
        low, high = np.searchsorted(values, sets[i]), np.searchsorted(values, sets[i], "right")
        n = high - low
        at = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
        shared = np.bincount(owner[at], minlength=len(sets))
        similar = SIMILAR[1] * shared >= SIMILAR[0] * (size + size[i] - shared)
        for g in np.unique(group[similar]):
            if g != group[i]:
                j = np.flatnonzero(similar & (group == g))[0]
                links.append((nodes[i], nodes[j]))
                group[group == g] = group[i]


def _link_block(block: pa.Table, shingle: int) -> pa.Table:
    nodes, sets = [], []
    for piece in text_slices(block.to_batches()):
        words = words_of(piece)
        wanted = piece.rows.column("node").to_pylist()
        for i, s in enumerate(shingle_sets(words, shingle)):
            # Another row may have the same id and other words.
            if int(signed(sequence_hash(words, i)[None])[0]) == wanted[i]:
                nodes.append(wanted[i])
                sets.append(s)
    return link_table(link_sets(np.array(nodes, np.int64), sets) if sets else [])


def linked(docs: DataFrame, members: DataFrame, shingle: int) -> DataFrame:
    """Links (a, b) between nodes of one neighbourhood; ``members`` has component, node, doc_id and n_shingles."""
    placed = in_blocks(members, "component", F.ceil(F.sum("n_shingles") / BLOCK)).select(
        "doc_id", "node", "component", "low", "high")
    return docs.selectExpr("cast(doc_id as long) doc_id", "text").join(placed, "doc_id").drop("doc_id").groupBy(
        "component", "low", "high").applyInArrow(lambda block: _link_block(block, shingle), "a long, b long")


def near_duplicate_groups(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """Group of every document in ``docs`` (doc_id, text): the smallest id that links lead to."""
    rows = materialize(sketches(docs, shingle), "sketches")
    nodes = rows.where("node is not null").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch"))
    nodes = materialize(nodes, "distinct-sketches")
    members = neighbourhoods(nodes).join(nodes.drop("sketch"), "node").where("doc_id is not null")
    groups = connected_components(linked(docs, members, shingle))
    named = nodes.select("node", "doc_id").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = named.join(least, "component").select("node", "component_id")
    component = F.coalesce("component_id", "doc_id")
    return rows.select("doc_id", "n_shingles", "node").join(named, "node", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))
