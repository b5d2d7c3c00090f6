"""Benchmark decontamination: documents that hold a benchmark item or a paraphrase of one.

1. Words of the items are weighted by how rare they are among all documents;
   the most common still carry some weight, as an item may stand in many
   documents.  Items longer than a passage are cut into parts of its length.
2. A latent space holds all directions of the items' TF-IDF vectors and the
   leading ones of the passages of all documents beside them.  These come from a
   randomised singular value decomposition, whose products Spark sums.
3. Every passage of every document is projected.  Those that carry a fair share
   of a part's weight are candidates for its item, whatever else they hold.
4. A candidate counts if the longest common subsequence of words covers enough
   of the item, or somewhat less of it and also the item's answer, its last
   sentence.

Items of fewer than ``MIN_WORDS`` words count only where all their words stand
side by side in order.  The others are handled in blocks of ``BLOCK`` parts, each
with a space of its own.  However many blocks there are, the documents are read
once to count words, once to fit the spaces, and once to search.  Null and empty texts match nothing.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirespark.llm.text_batches import TextSlice, Words, distinct, text_slices, word_windows, words_of

PASSAGE, STEP = 64, 32       # words of a passage, and between the starts of two
BLOCK = 256                  # parts of items of one latent space
EXTRA_RANK = 32              # dimensions beyond those of the parts
PROBES = 48                  # random directions from which these are found
_UNIT = 1 << 16              # sums are kept in whole parts of 1 / _UNIT, so their order changes nothing
COVERED = 0.25               # length of a passage along a part of an item, as a share of the part's own length
SAME, PARAPHRASE = 0.6, 0.45  # share of the item's words in the common subsequence, without and with the answer
MIN_WORDS = 8

_WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, item_id long, cosine double, common_words double, has_answer boolean"


@dataclass
class Item:
    """A benchmark item as words, with the words of its last sentence."""

    item_id: int
    words: list[str]
    answer: set[str]


@dataclass
class Space:
    """A latent space: weight and basis row of each known word hash, and its parts' items, unit vectors and lengths."""

    items: list[Item]
    hashes: np.ndarray
    weights: np.ndarray
    basis: np.ndarray
    vectors: np.ndarray
    lengths: np.ndarray


@dataclass
class Index:
    """All items: latent spaces for the long ones, and ids of the short ones by number of words and their hash."""

    spaces: list[Space]
    phrases: dict[int, dict[int, set[int]]]


def lower_words(text: str) -> list[str]:
    """Words of a text with A-Z lower-cased."""
    return _WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text))


def read_items(rows) -> list[Item]:
    """Items that have words, from rows (item_id, text)."""
    items = []
    for item_id, text in rows:
        words = lower_words(text or "")
        last = [s for s in re.split(r"(?<=[.?!])\s+|\n", (text or "").strip()) if s]
        if words:
            items.append(Item(item_id, words, set(lower_words(last[-1]))))
    return items


def lookup(table: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the hashes that a sorted table holds, and where it holds them."""
    at = np.minimum(np.searchsorted(table, hashes), len(table) - 1)
    found = np.flatnonzero(table[at] == hashes)
    return found, at[found]


@dataclass
class Passages:
    """TF-IDF passages of a slice, each made of two neighbouring stretches of ``STEP`` words.

    The terms of a stretch are stored once, from ``first`` on.  ``halves`` has a
    row for each passage; the number of stretches stands for an empty half.
    """

    document: np.ndarray
    number: np.ndarray
    halves: np.ndarray
    first: np.ndarray
    terms: np.ndarray

    def project(self, basis: np.ndarray) -> np.ndarray:
        """One row for each passage: the sum of its terms' rows in ``basis``."""
        rows = np.zeros((len(self.first) + 1, basis.shape[1]), basis.dtype)
        if len(self.first):
            np.add.reduceat(basis[self.terms], self.first, out=rows[:-1])
        return rows[self.halves[:, 0]] + rows[self.halves[:, 1]]

    def add_to_terms(self, total: np.ndarray, rows: np.ndarray) -> None:
        """Add each passage's row of ``rows`` to the rows of its terms in ``total``."""
        of_stretch = np.zeros((len(self.first) + 1, rows.shape[1]), rows.dtype)
        for half in self.halves.T:  # no stretch is the same half of two passages
            of_stretch[half] += rows
        if len(self.terms):
            stretch = np.repeat(np.arange(len(self.first)), np.diff(np.append(self.first, len(self.terms))))
            order = np.argsort(self.terms, kind="stable")
            terms, first = np.unique(self.terms[order], return_index=True)
            total[terms] += np.add.reduceat(of_stretch[stretch[order]], first)


def passages_of(words: Words, hashes: np.ndarray) -> Passages:
    """Overlapping passages that hold at least two words of the table."""
    hit, terms = lookup(hashes, words.hashes)
    document = words.document()[hit]
    key = document << 32 | (hit - words.first[document]) // STEP
    first = np.flatnonzero(np.append(True, key[1:] != key[:-1])[:len(key)])
    stretch, size = key[first], np.append(np.diff(np.append(first, len(key))), 0)
    passage = distinct(np.concatenate([stretch, stretch[stretch & 0xFFFFFFFF > 0] - 1]))
    halves = np.stack([passage, passage + 1], axis=1)
    at = np.minimum(np.searchsorted(stretch, halves), len(stretch) - 1)
    halves = np.where(stretch[at] == halves, at, len(stretch))
    full = size[halves].sum(axis=1) >= 2
    return Passages(passage[full] >> 32, passage[full] & 0xFFFFFFFF, halves[full], first, terms)


def document_frequencies(docs: DataFrame, hashes: np.ndarray) -> tuple[np.ndarray, int]:
    """In how many documents each hash occurs, and how many documents there are."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(hashes) + 1, np.int64)
        for piece in text_slices(batches):
            words = words_of(piece)
            hit, term = lookup(hashes, words.hashes)
            document = np.searchsorted(words.first, hit, "right")
            counts += np.bincount(distinct(document * len(hashes) + term) % len(hashes), minlength=len(counts))
            counts[-1] += len(piece.offsets) - 1
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(counts))), pa.array(counts)], names=["term", "n"])

    total = np.zeros(len(hashes) + 1, np.int64)
    for r in docs.select("text").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect():
        total[r.term] = r.n
    return total[:-1], int(total[-1])


def hashed(texts: list[str]) -> Words:
    """Hashed words of some texts, as the documents' words are hashed."""
    batch = pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], names=["text"])
    return words_of(next(text_slices([batch], slice_bytes=1 << 40)))


def item_space(parts: list[tuple[Item, list[str]]], vocabulary: np.ndarray, rarity: np.ndarray) -> Space:
    """The space of some parts of items alone, whose words all stand in the sorted ``vocabulary``."""
    words = hashed([" ".join(part) for _, part in parts])
    hashes = distinct(words.hashes)
    weights = rarity[np.searchsorted(vocabulary, hashes)]
    own = np.zeros((len(parts), len(hashes)), np.float32)
    np.add.at(own, (words.document(), np.searchsorted(hashes, words.hashes)), 1)
    own *= weights
    _, size, directions = np.linalg.svd(own, full_matrices=False)
    basis = directions[size > 1e-5 * size[0]].T
    vectors = own @ basis
    lengths = np.linalg.norm(vectors, axis=1)
    return Space([item for item, _ in parts], hashes, weights, basis, vectors / lengths[:, None], lengths)


def beside(basis: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """What is left of ``columns`` without their share in the orthonormal ``basis``."""
    return columns - basis @ (basis.T @ columns)


def passage_products(docs: DataFrame, spaces: list[Space], probes: list[np.ndarray]) -> list[np.ndarray]:
    """For each space, the matrix of all passages of ``docs``, transposed, times that matrix, times the probes."""
    tables = [(s.hashes, s.weights[:, None], (s.weights[:, None] * p).astype(np.float32)) for s, p in zip(spaces, probes)]
    starts = np.cumsum([0] + [len(s.hashes) for s in spaces])
    names = [f"p{i}" for i in range(PROBES)]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((starts[-1], PROBES))
        for piece in text_slices(batches):
            words = words_of(piece)
            for (hashes, _, weighted), start, end in zip(tables, starts, starts[1:]):
                p = passages_of(words, hashes)
                p.add_to_terms(total[start:end], p.project(weighted))
        for (_, weights, _), start, end in zip(tables, starts, starts[1:]):
            total[start:end] *= weights
        held = np.flatnonzero(total.any(axis=1))
        sums = np.rint(total[held] * _UNIT).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(held), *(pa.array(c) for c in sums.T)], names=["term", *names])

    total = np.zeros((starts[-1], PROBES))
    # One row for each word of the items, whatever the number of documents.
    rows = docs.select("text").mapInArrow(run, ", ".join(f"{n} long" for n in ["term", *names])).groupBy("term").agg(
        *(F.sum(n).alias(n) for n in names)).toArrow()
    total[rows["term"].to_numpy()] = np.stack([rows[n].to_numpy() for n in names], axis=1) / _UNIT
    return np.split(total, starts[1:-1])


def fit_spaces(docs: DataFrame, spaces: list[Space]) -> list[Space]:
    """Extend the items' spaces by the leading directions of all passages of ``docs`` beside them."""
    draw = np.random.default_rng(0)
    probes = [beside(s.basis, draw.standard_normal((len(s.hashes), PROBES))) for s in spaces]
    fitted = []
    for space, probe, product in zip(spaces, probes, passage_products(docs, spaces, probes)):
        product = beside(space.basis, product)
        size, turn = np.linalg.eigh(probe.T @ product)
        sure = size > 1e-6 * max(size[-1], 1.0)
        directions, strength, _ = np.linalg.svd(product @ (turn[:, sure] / np.sqrt(size[sure])), full_matrices=False)
        more = directions[:, strength > 1e-3 * strength[:1].sum()][:, :EXTRA_RANK].astype(np.float32)
        fitted.append(replace(space, basis=np.hstack([space.basis, more]), vectors=np.pad(space.vectors, ((0, 0), (0, more.shape[1])))))
    return fitted


def index_items(docs: DataFrame, benchmark: DataFrame) -> Index:
    """Read the benchmark in blocks and index every item."""
    blocks = max(1, -(-benchmark.count() // BLOCK))
    numbered = benchmark.selectExpr("cast(item_id as long) item_id", "text", f"pmod(xxhash64(item_id, text), {blocks}) block")
    index, parts = Index([], {}), []
    for block in range(blocks):
        for item in read_items(numbered.where(F.col("block") == block).select("item_id", "text").collect()):
            n = len(item.words)
            if n < MIN_WORDS:
                key = int(word_windows(hashed([" ".join(item.words)]), n)[0][0])
                index.phrases.setdefault(n, {}).setdefault(key, set()).add(item.item_id)
                continue
            cuts = np.linspace(0, n, -(-n // PASSAGE) + 1).astype(int)
            parts += [(item, item.words[a:b]) for a, b in zip(cuts, cuts[1:])]
    if parts:
        vocabulary = distinct(np.concatenate([distinct(hashed([" ".join(part)]).hashes) for _, part in parts]))
        seen, total = document_frequencies(docs, vocabulary)
        rarity = (np.log((total + 1) / (seen + 1)) + 0.1).astype(np.float32)
        index.spaces = fit_spaces(docs, [item_space(parts[at: at + BLOCK], vocabulary, rarity) for at in range(0, len(parts), BLOCK)])
    return index


def phrases_in(words: Words, phrases: dict[int, dict[int, set[int]]]) -> set[tuple[int, int]]:
    """(document, item id) of the short items whose words stand side by side in a slice."""
    found = set()
    for n, items in phrases.items():
        hashes, at = word_windows(words, n)
        hit = np.flatnonzero(np.isin(hashes, np.array(list(items), np.uint64)))
        document = np.searchsorted(words.first, at[hit], "right") - 1
        for d, key in set(zip(document.tolist(), hashes[hit].tolist())):
            found |= {(d, item_id) for item_id in items[key]}
    return found


def common_subsequence(a: list[str], b: list[str]) -> int:
    """Length of the longest common subsequence, with one bit for each word of ``a``."""
    places: dict[str, int] = {}
    for i, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << i
    every = (1 << len(a)) - 1
    row = every
    for word in b:
        shared = row & places.get(word, 0)
        row = ((row + shared) | (row - shared)) & every
    return len(a) - row.bit_count()


def leaks_in(piece: TextSlice, index: Index) -> dict[tuple[int, int], tuple[float, float, bool]]:
    """Leaked items of a slice by (document, item id): cosine, share of common words, and answer found."""
    words = words_of(piece)
    found = dict.fromkeys(phrases_in(words, index.phrases), (1.0, 1.0, True))
    data = piece.data.tobytes()
    for space in index.spaces:
        p = passages_of(words, space.hashes)
        latent = p.project(space.basis * space.weights[:, None])
        along = latent @ space.vectors.T
        cosine = along / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)
        for at, which in zip(*np.nonzero(along >= COVERED * space.lengths)):
            document, item = int(p.document[at]), space.items[which]
            key = document, item.item_id
            if found.get(key, (0, 0))[1] == 1:
                continue
            start = int(words.first[document] + p.number[at] * STEP)
            low = max(int(words.first[document]), start - len(item.words))
            high = min(int(words.first[document + 1]), start + PASSAGE + len(item.words))
            text = lower_words(data[words.start[low]: words.end[high - 1]].decode())
            share = common_subsequence(item.words, text) / len(item.words)
            answer = item.answer <= set(text)
            if (share >= SAME or share >= PARAPHRASE and answer) and share > found.get(key, (0, 0))[1]:
                found[key] = float(cosine[at, which]), share, answer
    return found


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each document of ``docs`` (doc_id, text) and item of ``benchmark`` (item_id, text) found in it."""
    index = index_items(docs, benchmark)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in text_slices(batches):
            ids = piece.rows.column("doc_id")
            rows = [(ids[d].as_py(), item, *values) for (d, item), values in leaks_in(piece, index).items()]
            types = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.bool_()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 5, types)],
                                             names=[f.split()[0] for f in SCHEMA.split(", ")])

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(run, SCHEMA)


def drop_leaked(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, with all their columns."""
    index = index_items(docs, benchmark)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in text_slices(batches):
            clean = np.ones(len(piece.offsets) - 1, bool)
            clean[[d for d, _ in leaks_in(piece, index)]] = False
            yield piece.rows.filter(pa.array(clean))

    return docs.mapInArrow(run, docs.schema)
