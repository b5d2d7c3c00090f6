"""Byte-level BPE: texts to token ids and back, with a segment tree over each piece.

A text is split by a pattern, and every piece is merged on its own.  A segment
tree over the byte positions of a piece holds the rank of the pair that starts
at each position, and at its root the lowest rank, leftmost first.  A merge
takes the root, joins that pair and updates three positions, each in
logarithmic time, so a piece of a million bytes takes no detour.  Pieces that
were merged before are looked up.

Ranks come from a file of base64 tokens and their ranks, one pair a line, which
must hold all 256 single bytes.  It is read once where the job starts.  A null
text counts as empty and has no tokens; null ids decode to null.  Letters that
the newest versions of Unicode added may be cut otherwise than by a library
built on an older one.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType

#: How pieces are cut before merging: contractions, then letters, digits and other signs with one leading space, then space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
KNOWN_PIECES = 400_000    # pieces remembered in a task,
KNOWN_LENGTH = 64         # of at most so many characters each


class Pieces(dict):
    """Token ids of pieces; a missing piece is merged and, if short, remembered."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks

    def __missing__(self, piece: str) -> list[int]:
        data = piece.encode()
        whole = self.ranks.get(data)
        ids = merge_pairs(data, self.ranks) if whole is None else [whole]
        if len(piece) <= KNOWN_LENGTH:
            if len(self) >= KNOWN_PIECES:
                self.clear()
            self[piece] = ids
        return ids


def merge_pairs(data: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Merge neighbours of ``data`` by lowest rank, leftmost first, until no pair has a rank."""
    size, worst = len(data), len(ranks)    # the rank of a pair that is no token
    leaves = 1 << max(1, (size - 1).bit_length())
    none = worst * leaves                  # a key is rank * leaves + position, and below this if the pair has a rank
    rank_of = ranks.get
    after = list(range(1, size + 2))       # where the token at a position ends, and the next one starts
    before = list(range(-1, size))
    tree = [none] * leaves
    tree += [rank_of(data[at: at + 2], worst) * leaves + at for at in range(size - 1)]
    tree += [none] * (2 * leaves - len(tree))
    for node in range(leaves - 1, 0, -1):
        low, high = tree[2 * node], tree[2 * node + 1]
        tree[node] = low if low < high else high
    while (key := tree[1]) < none:
        at = key & (leaves - 1)
        gone = after[at]
        end = after[at] = after[gone]
        before[end] = at
        start = before[at]
        changed = [(gone, none), (at, rank_of(data[at: after[end]], worst) * leaves + at if end < size else none)]
        if start >= 0:
            changed.append((start, rank_of(data[start: end], worst) * leaves + start))
        for node, key in changed:
            node += leaves
            tree[node] = key
            while node > 1:
                other = tree[node ^ 1]
                if other < key:
                    key = other
                node >>= 1
                if tree[node] == key:
                    break
                tree[node] = key
    ids, at = [], 0
    while at < size:
        ids.append(ranks[data[at: after[at]]])
        at = after[at]
    return ids


@lru_cache(maxsize=2)
def parse_ranks(lines: bytes) -> dict[bytes, int]:
    """Tokens and their ranks from the contents of a rank file."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines()) if token}


@lru_cache(maxsize=1)
def known_pieces(lines: bytes) -> Pieces:
    """The pieces that this worker process knows, kept from task to task."""
    return Pieces(parse_ranks(lines))


def read_rank_file(path: str) -> bytes:
    with open(path, "rb") as f:
        return f.read()


def encode_texts(docs: DataFrame, rank_file: str, column: str = "text", into: str = "ids") -> DataFrame:
    """``docs`` with the token ids of ``column`` in place of it, as the array ``into``; other columns stay."""
    lines = read_rank_file(rank_file)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, split = known_pieces(lines), regex.compile(SPLIT)
        for batch in batches:
            texts = batch.column(column)
            ends, ids = np.zeros(len(texts) + 1, np.int64), []
            for i, text in enumerate(texts):
                found = map(pieces.__getitem__, split.findall(text.as_py() or ""))
                ids.append(np.fromiter(chain.from_iterable(found), np.int32))
                ends[i + 1] = ends[i] + len(ids[-1])
            held = pa.ListArray.from_arrays(ends.astype(np.int32), pa.array(np.concatenate(ids) if ids else [], pa.int32()))
            kept = [c for c in batch.schema.names if c != column]
            yield pa.RecordBatch.from_arrays([*batch.select(kept).columns, held], names=[*kept, into])

    rest = docs.drop(column, into)
    return docs.select(*rest.columns, column).mapInArrow(
        run, StructType([*rest.schema, StructField(into, ArrayType(IntegerType()))]))


def decode_ids(tokens: DataFrame, rank_file: str, column: str = "ids", into: str = "decoded") -> DataFrame:
    """``tokens`` with the bytes that the ids of ``column`` stand for added as ``into``."""
    lines = read_rank_file(rank_file)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_id = {rank: token for token, rank in parse_ranks(lines).items()}
        table = pa.array([by_id.get(i) for i in range(max(by_id) + 1)], pa.binary())
        for batch in batches:
            ids = batch.column(column)
            parts = pa.ListArray.from_arrays(ids.offsets, table.take(ids.values), mask=ids.is_null())
            yield pa.RecordBatch.from_arrays([*batch.columns, pc.binary_join(parts, b"")], names=[*batch.schema.names, into])

    tokens = tokens.drop(into)
    return tokens.mapInArrow(run, StructType([*tokens.schema, StructField(into, BinaryType())]))
