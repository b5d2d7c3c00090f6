"""Collocations: frequent phrases whose words belong together, mined set by set.

Texts are cut into pieces at punctuation and line ends, and phrases never cross
a piece.  The occurrences of all frequent phrases of one length form a relation,
written to the shared checkpoint folder.  Each of its rows is a run: phrases that
begin at successive words, up to the next gap.  Joining every phrase of a run
with the next one gives the occurrences of phrases one word longer; these are
counted in groups, and only occurrences of frequent groups go into the next
relation.  A phrase with gaps on both sides has no part in a longer one and is
left out.  Rows are short, so that tasks hold little of the relation at a time.

The semi-join with the frequent groups uses a table of ``FILTER_BITS`` bits, so
tasks need the same memory however many phrases there are.  A phrase let
through by chance costs time but changes nothing, as its own count decides.
Phrases are told apart by 64-bit hashes.

A phrase is scored by how much more often it occurs than chance would join its
two parts, at the cut where this is least.  Null texts have no words, and a
null language is ``und``.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirespark.llm.text_batches import LOWER_ASCII, RangeHash, TextSlice, distinct, mix, signed, text_slices, word_edges
from hirespark.session import materialize

MIN_COUNT = 100
MAX_WORDS = 5
TOP = 2_000
FILTER_BITS = 27
_BLOCK_BITS = 17                # of the table collected as one row
FLUSH_ROWS = 1_000_000
SENT_ROWS = 1 << 16             # counts passed on at once
PLACES = 1 << 18                # occurrences joined at once

# Bytes as words see them: A-Z in lower case, all that ends a piece as a line end.
_TO_WORDS = LOWER_ASCII.copy()
_TO_WORDS[[*b".,;:!?\x0a\x0b\x0c\x0d"]] = 10

RELATION = "run array<bigint>"


def _language_codes(langs: list[str]) -> np.ndarray:
    codes = {lang: int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest()) for lang in set(langs)}
    return np.array([codes[lang] for lang in langs], np.uint64)


def _words(piece: TextSlice) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Languages of a slice's documents; their first words; and each word's start, end, position and hash.

    Positions leave a gap between pieces, and so between documents.
    """
    langs = piece.rows.column("lang").to_pylist()
    data = _TO_WORDS[piece.data]
    start, end = word_edges(data, piece.offsets)
    first = np.searchsorted(start, piece.offsets)
    document = np.repeat(np.arange(len(langs)), np.diff(first))
    hashes = mix(RangeHash(data).of(start, end) ^ _language_codes(langs)[document]) if len(start) else np.zeros(0, np.uint64)
    at = np.arange(len(start)) + np.cumsum(data == 10)[start] + document if len(start) else start
    return langs, first, start, end, at, hashes


def _by_language(docs: DataFrame) -> DataFrame:
    return docs.selectExpr("coalesce(string(lang), 'und') lang", "text")


def count_words(docs: DataFrame) -> DataFrame:
    """All words by language: columns phrase (hash), lang, text, a (occurrences)."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in text_slices(batches, slice_bytes=1 << 20):
            langs, first, start, end, _, hashes = _words(piece)
            found, one, n = np.unique(hashes, return_index=True, return_counts=True)
            document = np.searchsorted(first, one, "right") - 1
            data = _TO_WORDS[piece.data].tobytes()
            yield pa.RecordBatch.from_arrays(
                [pa.array(signed(found)), pa.array([langs[d] for d in document], pa.string()),
                 pa.array([data[s:e].decode() for s, e in zip(start[one].tolist(), end[one].tolist())], pa.string()),
                 pa.array(n)], names=["phrase", "lang", "text", "a"])

    found = _by_language(docs).mapInArrow(run, "phrase bigint, lang string, text string, a bigint")
    return found.groupBy("phrase", "lang", "text").agg(F.sum("a").alias("a"))


def hash_filter(phrases: DataFrame) -> np.ndarray:
    """A table of ``FILTER_BITS`` bits, packed, with those of all ``phrases`` set."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(1 << (FILTER_BITS - 3), np.uint8)
        for batch in batches:
            bits = distinct(batch.column("phrase").to_numpy().view(np.uint64) >> np.uint64(64 - FILTER_BITS))
            place, first = np.unique(bits >> np.uint64(3), return_index=True)
            if len(bits):
                table[place] |= np.bitwise_or.reduceat(np.uint8(128) >> (bits & np.uint64(7)).astype(np.uint8), first)
        blocks = table.reshape(-1, 1 << (_BLOCK_BITS - 3))
        for block in np.flatnonzero(blocks.any(axis=1)).tolist():
            yield pa.RecordBatch.from_pydict({"block": [block], "bits": [blocks[block].tobytes()]})

    block = F.shiftrightunsigned("phrase", 64 - FILTER_BITS + _BLOCK_BITS)
    table = np.zeros((1 << (FILTER_BITS - _BLOCK_BITS), 1 << (_BLOCK_BITS - 3)), np.uint8)
    # At most one row for each block of the table.
    for row in phrases.select("phrase").repartition(block).mapInArrow(run, "block long, bits binary").collect():
        table[row.block] |= np.frombuffer(row.bits, np.uint8)
    return table.ravel()


def _held(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    bit = hashes >> np.uint64(64 - FILTER_BITS)
    return (table[bit >> np.uint64(3)] >> (np.uint8(7) - (bit & np.uint64(7)).astype(np.uint8))) & 1 == 1


def _runs(at: np.ndarray, phrases: np.ndarray) -> pa.RecordBatch:
    """Rows of a relation from phrases and their positions, in order; phrases without a neighbour are left out."""
    meets = np.diff(at) == 1
    follows, leads = (np.append(*m)[:len(at)] for m in ((False, meets), (meets, False)))
    kept = follows | leads
    ends = np.append(np.flatnonzero(~follows[kept]), np.count_nonzero(kept))
    return pa.RecordBatch.from_arrays(
        [pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(signed(phrases[kept])))], names=["run"])


def word_relation(docs: DataFrame, frequent: DataFrame) -> DataFrame:
    """Occurrences of frequent words."""
    table = docs.sparkSession.sparkContext.broadcast(hash_filter(frequent))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in text_slices(batches):
            *_, at, hashes = _words(piece)
            kept = _held(table.value, hashes)
            yield _runs(at[kept], hashes[kept])

    return _by_language(docs).mapInArrow(run, RELATION)


def _pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut a relation's batches into pieces of up to ``PLACES`` occurrences; a run with more is a piece of its own."""
    for batch in batches:
        ends = np.cumsum(pc.list_value_length(batch.column(0)).to_numpy())
        start = done = 0
        while start < len(ends):
            end = max(start + 1, int(np.searchsorted(ends, done + PLACES, "right")))
            yield batch.slice(start, end - start)
            start, done = end, int(ends[end - 1])


def _joined(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join each phrase of a run with the next one: their positions, with a gap after each run, and both parts."""
    phrases = batch.column(0).flatten().to_numpy().view(np.uint64)
    inside = np.ones(len(phrases), bool)
    inside[np.cumsum(pc.list_value_length(batch.column(0)).to_numpy()) - 1] = False
    at = np.flatnonzero(inside)
    return at, phrases[at], phrases[at + 1]


def _longer(start: np.ndarray, rest: np.ndarray) -> np.ndarray:
    """Hashes of phrases from those of their two parts: all but the last word, and all but the first."""
    return mix(start * np.uint64(0x9E3779B97F4A7C15) + rest)


def count_longer(relation: DataFrame, min_count: int) -> DataFrame:
    """Frequent phrases one word longer than those of ``relation``: columns phrase, start and rest (its two parts), a."""

    def grouped(parts: list) -> Iterator[pa.RecordBatch]:
        start, rest = (np.concatenate(p) for p in zip(*parts))
        phrase = _longer(start, rest)
        order = np.argsort(phrase)
        phrase = phrase[order]
        first = np.flatnonzero(np.append(True, phrase[1:] != phrase[:-1]))
        one, n = order[first], np.diff(np.append(first, len(phrase)))
        for i in range(0, len(n), SENT_ROWS):
            some = slice(i, i + SENT_ROWS)
            yield pa.RecordBatch.from_arrays([pa.array(signed(start[one[some]])), pa.array(signed(rest[one[some]])), pa.array(n[some])],
                                             names=["start", "rest", "a"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, rows = [], 0
        for batch in _pieces(batches):
            _, start, rest = _joined(batch)
            parts.append((start, rest))
            rows += len(start)
            if rows >= FLUSH_ROWS:
                yield from grouped(parts)
                parts, rows = [], 0
        if rows:
            yield from grouped(parts)

    def named(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start, rest = (batch.column(c).to_numpy().view(np.uint64) for c in ("start", "rest"))
            yield pa.RecordBatch.from_arrays([pa.array(signed(_longer(start, rest))), *batch.columns], names=["phrase", "start", "rest", "a"])

    found = relation.mapInArrow(run, "start bigint, rest bigint, a bigint")
    return found.groupBy("start", "rest").agg(F.sum("a").alias("a")).where(F.col("a") >= min_count).mapInArrow(
        named, "phrase bigint, start bigint, rest bigint, a bigint")


def longer_relation(relation: DataFrame, frequent: DataFrame) -> DataFrame:
    """Occurrences of the ``frequent`` phrases that are one word longer than those of ``relation``."""
    table = relation.sparkSession.sparkContext.broadcast(hash_filter(frequent))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _pieces(batches):
            at, start, rest = _joined(batch)
            phrase = _longer(start, rest)
            kept = _held(table.value, phrase)
            yield _runs(at[kept], phrase[kept])

    return relation.mapInArrow(run, RELATION)


def _described(longer: DataFrame, shorter: DataFrame) -> DataFrame:
    """Give phrases their text and the counts of all their beginnings (``heads``) and ends (``tails``)."""
    start = shorter.select(F.col("phrase").alias("start"), "lang", F.col("text").alias("start_text"), "heads")
    rest = shorter.select(F.col("phrase").alias("rest"), F.substring_index("text", " ", -1).alias("last"), "tails")
    return longer.join(start, "start").join(rest, "rest").select(
        "phrase", "lang", F.concat_ws(" ", "start_text", "last").alias("text"), "a",
        F.concat("heads", F.array("a")).alias("heads"), F.concat("tails", F.array("a")).alias("tails"), "start", "rest")


def _scored(phrases: DataFrame) -> DataFrame:
    """Add l, r and score of the weakest cut: l and r count the parts, score is 1000 * a * n / (l * r), rounded down."""
    cut = """array_min(transform(sequence(1, size(heads) - 1), k -> struct(
        (cast(1000 * a as decimal(19, 0)) * cast(n as decimal(18, 0)))
            div (cast(heads[k - 1] as decimal(18, 0)) * cast(tails[size(tails) - k - 1] as decimal(18, 0))) as score,
        k, heads[k - 1] as l, tails[size(tails) - k - 1] as r)))"""
    return phrases.withColumn("cut", F.expr(cut)).select("lang", F.col("text").alias("phrase"), "a", "cut.l", "cut.r", "n", "cut.score")


def find_collocations(docs: DataFrame, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language in ``docs`` (text, lang), best first.

    Phrases have 2 to ``max_words`` words and occur ``min_count`` times or more.
    One that never occurs outside a longer frequent phrase is left out.
    Columns: lang, rank, phrase, a, l, r, n (words of the language), score.
    """
    words = materialize(count_words(docs), "collocation-words")
    totals = words.groupBy("lang").agg(F.sum("a").alias("n"))
    frequent = materialize(words.where(F.col("a") >= min_count).select(
        "phrase", "lang", "text", "a", F.array("a").alias("heads"), F.array("a").alias("tails")), "collocation-phrases")
    relation = materialize(word_relation(docs, frequent), "collocation-places")
    by_length = []
    for length in range(2, max_words + 1):
        counted = materialize(count_longer(relation, min_count), "collocation-groups")
        frequent = materialize(_described(counted, frequent), "collocation-phrases")
        by_length.append(frequent)
        if length < max_words:
            relation = materialize(longer_relation(relation, frequent), "collocation-places")
    kept = []
    for phrases, longer in zip(by_length, [*by_length[1:], None]):
        if longer is not None:
            inside = longer.select(F.explode(F.array("start", "rest")).alias("phrase"), "a").distinct()
            phrases = phrases.join(inside, ["phrase", "a"], "left_anti").select(phrases.columns)
        kept.append(phrases)
    scored = _scored(reduce(DataFrame.unionByName, kept).join(totals, "lang"))
    best_first = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return scored.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= top).select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
