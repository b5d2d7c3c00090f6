"""Language-model scores from a probabilistic suffix tree over characters.

The model predicts the next byte of a lower-cased text whose words are joined
by one space.  Its states are contexts of up to ``DEPTH`` bytes.  A context is
kept when it is frequent enough (``MIN_SHARE`` of all training bytes) and the
bytes after it are distributed clearly differently than after the context one
byte shorter.  Each byte is scored in the state of the longest kept context
that precedes it, smoothed by the states of its shorter contexts.  At most ``1 / MIN_SHARE`` contexts
of each length can be that frequent, so the tree that is sent to the tasks has
a fixed largest size, while its counts come from every training document.

Next to it stands a plain word model: the smoothed log probability of every
word and of one end mark for each text.  Words that make up at least
``1 / COMMON_WORDS`` of all training tokens, at most ``COMMON_WORDS`` of them,
are looked up in the task; the others are joined with the count table.

Null and empty texts hold the end mark alone.  Repeated rows and null ids each
get a row of their own.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirespark.llm.text_batches import LOWER_ASCII, TextSlice, Words, mix, signed, text_slices, words_of
from hirespark.session import materialize

DEPTH = 6                 # bytes of the longest context
MIN_SHARE = 1e-6          # of all training bytes, for a context to be a state
MIN_DIVERGENCE = 0.002    # nats for each occurrence, against the context one byte shorter
COMMON_WORDS = 1_000_000
TALLY_SIZE = 1 << 20      # distinct keys that a task holds before it passes them on

_END = 10                 # closes every text, and fills the context of its first bytes
_END_WORD = np.uint64(0)  # key of the end mark among the word hashes


@dataclass
class Symbols:
    """Bytes of a slice as the model sees them, with each context packed into one integer."""

    codes: np.ndarray     # the DEPTH bytes before a byte, and that byte in the lowest place
    document: np.ndarray


def symbols_of(piece: TextSlice, words: Words) -> Symbols:
    """Join the words of each document by single spaces, close it with the end mark, and pack contexts."""
    n_docs, length, document = len(piece.offsets) - 1, words.end - words.start, words.document()
    size = np.maximum(np.bincount(document, length + 1, minlength=n_docs), 1).astype(np.int64) + DEPTH
    offsets = np.concatenate([[0], np.cumsum(size)])
    before = np.concatenate([[0], np.cumsum(length + 1)])
    at = before[:-1] + (offsets[:-1] + DEPTH - before[words.first[:-1]])[document]
    stream = np.full(offsets[-1], _END, np.uint8)
    letters = np.arange(length.sum())
    shift = np.concatenate([[0], np.cumsum(length)])[:-1]
    stream[letters + np.repeat(at - shift, length)] = LOWER_ASCII[piece.data[letters + np.repeat(words.start - shift, length)]]
    stream[(at + length)[np.arange(len(at)) + 1 < words.first[document + 1]]] = 32
    codes = np.zeros(len(stream), np.uint64)
    for i in range(DEPTH + 1):
        codes[i:] |= stream[: len(stream) - i].astype(np.uint64) << np.uint64(8 * i)
    scored = np.ones(len(stream), bool)
    scored[(offsets[:-1, None] + np.arange(DEPTH)).ravel()] = False
    return Symbols(codes[scored], np.repeat(np.arange(n_docs), size - DEPTH))


def _low_bytes(n: int) -> int:
    """Mask of the lowest ``n`` bytes, as Spark's signed integer."""
    return -1 if n == 8 else (1 << 8 * n) - 1


class Tally:
    """Counts of 64-bit keys, merged by sorting whenever many have gathered."""

    def __init__(self, kind: int):
        self.kind, self.keys, self.counts, self.loose = kind, [], [], 0

    def add(self, keys: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Count ``keys``; passes everything on once too many distinct keys are held."""
        keys, counts = np.unique(keys, return_counts=True)
        self.keys.append(keys)
        self.counts.append(counts)
        self.loose += len(keys)
        if self.loose > 2 * TALLY_SIZE:
            self._merge()
            if self.loose > TALLY_SIZE:
                yield from self.flush()

    def _merge(self) -> None:
        keys, counts = np.concatenate(self.keys), np.concatenate(self.counts)
        order = np.argsort(keys)
        keys = keys[order]
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        self.keys, self.counts, self.loose = [keys[first]], [np.add.reduceat(counts[order], first)], len(first)

    def flush(self) -> Iterator[pa.RecordBatch]:
        """Pass on what is held, and start again."""
        if self.loose:
            self._merge()
            keys, counts = self.keys[0], self.counts[0]
            for i in range(0, len(keys), 1 << 18):
                part = keys[i: i + (1 << 18)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(part), self.kind, np.int32)), pa.array(signed(part)),
                     pa.array(counts[i: i + (1 << 18)])], names=["kind", "key", "n"])
        self.keys, self.counts, self.loose = [], [], 0


def corpus_counts(docs: DataFrame) -> DataFrame:
    """Counts over all texts: of words by hash (kind 0), and of bytes with their contexts (kind 1)."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tallies = Tally(0), Tally(1)
        for piece in text_slices(batches):
            words = words_of(piece)
            ends = np.full(len(piece.offsets) - 1, _END_WORD)
            yield from tallies[0].add(np.concatenate([words.hashes, ends]))
            yield from tallies[1].add(symbols_of(piece, words).codes)
        for tally in tallies:
            yield from tally.flush()

    return docs.select("text").mapInArrow(run, "kind int, key long, n long").groupBy("kind", "key").agg(F.sum("n").alias("n"))


def tree_states(counts: DataFrame) -> DataFrame:
    """Kept contexts with their next bytes: level, pair (context and next byte), n, and total of the context."""
    grams = counts.where("kind = 1")
    all_bytes = grams.agg(F.sum("n")).first()[0] or 0

    def of_levels(grams: DataFrame, levels: range) -> DataFrame:
        at = F.explode(F.array(*(F.struct(F.lit(d).alias("level"), F.col("key").bitwiseAND(_low_bytes(d + 1)).alias("pair"))
                                 for d in levels))).alias("at")
        return grams.select(at, "n").groupBy("at.level", "at.pair").agg(F.sum("n").alias("n"))

    # Short contexts are few, so they are counted from their own totals and not once more from every long one.
    short = grams.groupBy(F.col("key").bitwiseAND(_low_bytes(DEPTH // 2 + 1)).alias("key")).agg(F.sum("n").alias("n"))
    pairs = of_levels(short, range(DEPTH // 2 + 1)).unionByName(of_levels(grams, range(DEPTH // 2 + 1, DEPTH + 1)))
    pairs = pairs.withColumn("context", F.shiftrightunsigned("pair", 8))
    totals = pairs.groupBy("level", "context").agg(F.sum("n").alias("total")).where(F.col("total") >= MIN_SHARE * all_bytes)
    # Rarer pairs are left to the smoothing, so at most 16 / MIN_SHARE pairs of a level stay.
    pairs = materialize(pairs.where(F.col("n") >= MIN_SHARE / 16 * all_bytes).join(totals, ["level", "context"]), "tree-pairs")
    shorter = pairs.select((F.col("level") + 1).alias("level"), F.col("pair").alias("suffix"),
                           (F.col("n") / F.col("total")).alias("expected"))
    suffix = F.expr("pair & (shiftleft(1L, 8 * level) - 1)")
    gain = F.sum(F.col("n") / F.col("total") * F.log(F.col("n") / F.col("total") / F.col("expected")))
    kept = pairs.withColumn("suffix", suffix).join(shorter, ["level", "suffix"]).groupBy("level", "context").agg(
        gain.alias("gain")).where(F.col("gain") >= MIN_DIVERGENCE).select("level", "context")
    root = pairs.where("level = 0")
    return pairs.join(kept, ["level", "context"]).unionByName(root).select("level", "pair", "n", "total")


class SuffixTree:
    """Sorted arrays of states and their next bytes, by context length.

    A state blends its own counts with the distribution of the next shorter
    state, which weighs as much as the number of different bytes seen here.
    """

    def __init__(self, states):
        self.levels = []
        for level in range(DEPTH + 1):
            s = states[states.level == level]
            pair = s.pair.to_numpy(np.int64).view(np.uint64)
            order = np.argsort(pair)
            pair, n, total = pair[order], s.n.to_numpy(np.float64)[order], s.total.to_numpy(np.float64)[order]
            context, first, size = np.unique(pair >> np.uint64(8), return_index=True, return_counts=True)
            weight = np.repeat(size, size)
            seen = np.log10((n + weight * 10 ** self.log10(pair)) / (total + weight))
            self.levels.append((context, np.log10(size / (total[first] + size)), pair, seen))

    def log10(self, codes: np.ndarray) -> np.ndarray:
        """Log probability of the last byte of each code after its longest kept context."""
        result = np.zeros(len(codes))
        left = np.arange(len(codes))
        for level in range(len(self.levels) - 1, -1, -1):
            context, unseen, pair, seen = self.levels[level]
            if not len(context) or not len(left):
                continue
            wanted = codes[left] & np.uint64((1 << 8 * (level + 1)) - 1)
            exact = np.minimum(np.searchsorted(pair, wanted), len(pair) - 1)
            found = pair[exact] == wanted
            result[left[found]] += seen[exact[found]]
            left, wanted = left[~found], wanted[~found] >> np.uint64(8)
            at = np.minimum(np.searchsorted(context, wanted), len(context) - 1)
            here = context[at] == wanted
            result[left[here]] += unseen[at[here]]
        result[left] -= np.log10(256.0)
        return result


def score_texts(docs: DataFrame, held_out: str) -> DataFrame:
    """Model and word-model scores of all ``docs`` (doc_id, text).

    Both models learn from the rows for which the SQL condition ``held_out`` is
    not true.
    """
    rows = docs.selectExpr("cast(doc_id as long) doc_id", "text", f"coalesce({held_out}, false) held_out")
    counts = materialize(corpus_counts(rows.where("not held_out")), "corpus-counts")
    words = counts.where("kind = 0").select("key", F.col("n").alias("count"))
    n, v = words.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    common = words.where(F.col("count") >= max(1.0, n / COMMON_WORDS)).toArrow().to_pandas().sort_values("key")
    common_keys, common_logs = common["key"].to_numpy(np.int64), np.log10(common["count"].to_numpy(np.float64) + 0.1)
    tree = SuffixTree(tree_states(counts).toArrow().to_pandas())

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in text_slices(batches):
            words = words_of(piece)
            symbols = symbols_of(piece, words)
            codes, which = np.unique(symbols.codes, return_inverse=True)
            n_docs = len(piece.offsets) - 1
            score = np.bincount(symbols.document, tree.log10(codes)[which], minlength=n_docs)
            keys = signed(np.concatenate([words.hashes, np.full(n_docs, _END_WORD)]))
            document = np.concatenate([words.document(), np.arange(n_docs)])
            at = np.minimum(np.searchsorted(common_keys, keys), max(0, len(common_keys) - 1))
            known = common_keys[at] == keys if len(common_keys) else np.zeros(len(keys), bool)
            n_known = np.bincount(document[known], minlength=n_docs)
            base = np.bincount(document[known], common_logs[at[known]], minlength=n_docs).astype(float)
            row = piece.rows.column("row").to_numpy()
            # One row for each text, spread by its number, then one for each word to look up.
            yield pa.RecordBatch.from_arrays(
                [piece.rows.column("row"), pa.array(signed(mix(row.astype(np.uint64)))), piece.rows.column("doc_id"),
                 piece.rows.column("held_out"), pa.array(words.counts + 1), pa.array(n_known), pa.array(base), pa.array(score)],
                names=names)
            rest = ~known
            nothing = [pa.nulls(int(rest.sum()), t) for t in (pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.float64(), pa.float64())]
            yield pa.RecordBatch.from_arrays([pa.array(row[document[rest]]), pa.array(keys[rest]), *nothing], names=names)

    schema = "row long, key long, doc_id long, held_out boolean, n_tokens long, n_common long, common_score double, score double"
    names = [f.split()[0] for f in schema.split(", ")]
    found = rows.withColumn("row", F.monotonically_increasing_id()).mapInArrow(run, schema).join(words, "key", "left")
    is_word = F.col("n_tokens").isNull()
    return found.groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.max("held_out").alias("held_out"), F.max("n_tokens").alias("n_tokens"),
        (F.max("n_common") + F.count_if(is_word & F.col("count").isNotNull())).alias("n_known"),
        F.lit(n).cast("long").alias("train_tokens"),
        (F.max("common_score") + F.coalesce(F.sum(F.when(is_word, F.log10(F.coalesce("count", F.lit(0)) + 0.1))), F.lit(0.0))
         - F.max("n_tokens") * float(np.log10(n + 0.1 * (v + 1)))).alias("base_score"),
        F.max("score").alias("score")).drop("row")
