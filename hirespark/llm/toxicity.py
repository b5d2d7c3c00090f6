"""Toxicity score: a linear classifier on character n-grams scaled by naive Bayes ratios.

Training counts in how many toxic and other labelled documents each n-gram
occurs.  Every n-gram that occurs in ``MIN_DOCUMENTS`` toxic ones, in a share of
them ``LEAD`` times that of the others and beyond chance, is a feature, worth its log-count ratio when
present, and a logistic regression on them gives the score.  N-grams are told
apart by 64-bit hashes, so no other text passes for a feature.

A text is scored in windows of about ``WINDOW`` bytes and is as toxic as its
worst one; a long text thus holds no more features by chance than a short one.
Training rows are drawn by a hash of their id and number about
``MAX_TRAINING_ROWS`` however many labels there are; every whole text is scored.

Null and empty texts have no n-grams and get the score of the intercept.
Labels other than 0 and 1 are not used; repeated labels of a document count
once, as toxic if any of them is.  Documents with equal ids are scored each by
its own text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirespark.llm.text_batches import LOWER_ASCII, RangeHash, TextSlice, signed, text_slices
from hirespark.session import materialize

MAX_TRAINING_ROWS = 20_000
GRAM_LENGTHS = (5, 6, 7)      # bytes
MIN_DOCUMENTS = 5
SIGNIFICANCE = 40.0           # square of the standard score by which the classes must differ
LEAD = 2.0
WINDOW = 4_096
REJECT_AT = 0.7
FLUSH_ROWS = 1_000_000
_TABLE_BITS = 22


def window_starts(piece: TextSlice, size: int = WINDOW) -> np.ndarray:
    """Where the windows of all documents start, at a space if there is one nearby, and the end of the last."""
    length = np.diff(piece.offsets)
    more = np.maximum(0, -(-length // size) - 1)
    cut = np.repeat(piece.offsets[:-1], more) + size * (np.arange(more.sum()) - np.repeat(np.cumsum(more) - more, more) + 1)
    if len(cut):
        near = piece.data[cut[:, None] - np.arange(64)] == 32
        cut = cut - np.argmax(near, 1)
    return np.sort(np.concatenate([piece.offsets, cut]))


class GramIndex:
    """Finds which n-grams of a text are in a list of hashes."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = np.sort(hashes)
        self._seen = np.zeros(1 << _TABLE_BITS, bool)   # spares most lookups
        self._seen[self.hashes >> np.uint64(64 - _TABLE_BITS)] = True

    def present(self, piece: TextSlice, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The distinct (part, place in the list) pairs of n-grams that lie within one part of the slice."""
        found = [np.zeros(0, np.int64)]
        for gram, part in grams_of(piece, starts, self._seen):
            place = np.minimum(np.searchsorted(self.hashes, gram), len(self.hashes) - 1)
            held = self.hashes[place] == gram
            found.append(part[held] * len(self.hashes) + place[held])
        pairs = np.sort(np.concatenate(found))
        return pairs // max(1, len(self.hashes)), pairs % max(1, len(self.hashes))


def grams_of(piece: TextSlice, starts: np.ndarray, seen: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, ...]]:
    """Hashes and parts of all n-grams, by length; only those whose first hash bits are ``seen``, if given.

    They come in order of part and hash, each once for a part.
    """
    hashes, size = RangeHash(LOWER_ASCII[piece.data]), len(piece.data)
    for n in GRAM_LENGTHS:
        if size < n:
            continue
        gram = hashes.of(slice(0, size - n + 1), slice(n, size + 1))
        at = np.arange(len(gram)) if seen is None else np.flatnonzero(seen[gram >> np.uint64(64 - _TABLE_BITS)])
        part = np.searchsorted(starts, at, "right") - 1
        inside = at + n <= starts[part + 1]
        gram, part = gram[at[inside]], part[inside]
        bounds = np.searchsorted(part, np.arange(len(starts)))
        for start, end in zip(bounds[:-1], bounds[1:]):
            gram[start:end].sort()
        first = np.append(True, (gram[1:] != gram[:-1]) | (part[1:] != part[:-1]))[:len(gram)]
        yield gram[first], part[first]


@dataclass
class ToxicityModel:
    """The features, their weights in the order of the index, and the intercept."""

    features: GramIndex
    weights: np.ndarray
    intercept: float

    def scores(self, piece: TextSlice) -> np.ndarray:
        """Probability that each document of the slice is toxic."""
        starts = window_starts(piece)
        window, feature = self.features.present(piece, starts)
        total = np.bincount(window, self.weights[feature], minlength=len(starts))
        # No text scores below an empty one, which has no window of its own.
        first = np.searchsorted(starts, piece.offsets[:-1], "right") - 1
        worst = np.maximum(0, np.maximum.reduceat(total, first))
        worst[np.diff(piece.offsets) == 0] = 0
        return 1 / (1 + np.exp(-(worst + self.intercept)))


def _toxic_grams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many documents each n-gram occurs."""
    held, size = [], 0

    def counted() -> pa.RecordBatch:
        gram, n = np.unique(np.concatenate([np.zeros(0, np.uint64), *held]), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(signed(gram)), pa.array(n)], names=["gram", "n"])

    for piece in text_slices(batches):
        for gram, _ in grams_of(piece, piece.offsets):
            held.append(gram)
            size += len(gram)
        if size > FLUSH_ROWS:
            yield counted()
            held, size = [], 0
    yield counted()


def training_rows(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> DataFrame:
    """Text and label of about ``max_rows`` labelled documents, chosen by a hash of their id."""
    labels = labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    share = min(1.0, max_rows / max(1, labels.count()))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    # At most about max_rows rows of two numbers, whatever the input.
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> ToxicityModel:
    """Train on the documents of ``docs`` (doc_id, text) that ``labels`` (doc_id, toxic) covers."""
    rows = materialize(training_rows(docs, labels, max_rows), "toxicity-training")
    total = {r.toxic: r["count"] for r in rows.groupBy("toxic").count().collect()}
    toxic, others = total.get(1, 0), total.get(0, 0)
    if not toxic or not others:
        return ToxicityModel(GramIndex(np.zeros(0, np.uint64)), np.zeros(0), 10.0 if toxic else -10.0)
    # What a bounded sample holds is bounded too.
    often = rows.where("toxic = 1").mapInArrow(_toxic_grams, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")) \
        .where(F.col("n") >= MIN_DOCUMENTS).toArrow()
    candidates = GramIndex(often.column("gram").to_numpy().view(np.uint64))
    in_toxic = often.column("n").to_numpy()[np.argsort(often.column("gram").to_numpy().view(np.uint64))]

    def held_in_others(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros(len(candidates.hashes), np.int64)
        for piece in text_slices(batches):
            n += np.bincount(candidates.present(piece, piece.offsets)[1], minlength=len(n))
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(n)), pa.array(n[n > 0])], names=["place", "n"])

    in_others = np.zeros(len(in_toxic), np.int64)
    counts = rows.where("toxic = 0").mapInArrow(held_in_others, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    in_others[counts.column("place").to_numpy()] = counts.column("n").to_numpy()
    share = (in_toxic + in_others) / (toxic + others)
    apart = (in_toxic / toxic - in_others / others) ** 2 / (share * (1 - share) + 1e-9) / (1 / toxic + 1 / others)
    ratio = np.log((in_toxic + 1) / (toxic + 2)) - np.log((in_others + 1) / (others + 2))
    chosen = (apart > SIGNIFICANCE) & (ratio > np.log(LEAD))
    features, ratio = GramIndex(candidates.hashes[chosen]), ratio[chosen]

    def vectors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in text_slices(batches):
            document, feature = features.present(piece, piece.offsets)
            ends = np.searchsorted(document, np.arange(len(piece.offsets))).astype(np.int32)
            held = pa.ListArray.from_arrays(pa.array(ends), pa.array(feature.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([piece.rows.column("toxic"), held], names=["toxic", "held"])

    sample = rows.mapInArrow(vectors, "toxic int, held array<int>").toArrow().combine_chunks()
    held = sample.column("held").combine_chunks()
    row = np.repeat(np.arange(len(held), dtype=np.int32), np.diff(held.offsets.to_numpy()))
    weights, intercept = logistic_regression(row, held.flatten().to_numpy(), ratio, sample.column("toxic").to_numpy().astype(float))
    return ToxicityModel(features, weights * ratio, float(intercept))


def logistic_regression(row: np.ndarray, column: np.ndarray, value: np.ndarray, y: np.ndarray, penalty: float = 1e-3,
                        steps: int = 150) -> tuple[np.ndarray, float]:
    """Weights and intercept by accelerated gradient descent; the penalty leaves the intercept alone.

    Row ``row[i]`` of the data holds ``value[column[i]]`` in that column, and 0 elsewhere.
    """
    row, column = row.astype(np.intp), column.astype(np.intp)
    held = value[column]
    rate = 4.0 / (float(np.square(held).sum() / max(1, len(y))) + 1.0)
    w = ahead = np.zeros(len(value) + 1)
    for step in range(steps):
        total = np.bincount(row, held * ahead[column], minlength=len(y)) + ahead[-1]
        error = 1 / (1 + np.exp(-total)) - y
        slope = np.bincount(column, held * error[row], minlength=len(value)) / len(y) + penalty * ahead[:-1]
        last, w = w, ahead - rate * np.append(slope, error.mean())
        ahead = w + step / (step + 3) * (w - last)
    return w[:-1], w[-1]


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score of every whole text in ``docs`` (doc_id, text)."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in text_slices(batches):
            yield pa.RecordBatch.from_arrays([piece.rows.column("doc_id"), pa.array(model.scores(piece))],
                                             names=["doc_id", "score"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(run, "doc_id long, score double")


def drop_toxic(docs: DataFrame, model: ToxicityModel, reject_at: float = REJECT_AT) -> DataFrame:
    """The rows of ``docs`` that score below ``reject_at``, with all their columns."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in text_slices(batches):
            yield piece.rows.filter(pa.array(model.scores(piece) < reject_at))

    return docs.mapInArrow(run, docs.schema)
