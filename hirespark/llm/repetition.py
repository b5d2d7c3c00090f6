"""Quality rules on repetition: how much of a text lies in repeated word runs and lines.

Every whole text is read once.  Rolling hashes of several word-window lengths
mark the windows that occur more than once in the same document; a document is
dropped when too many of its characters lie inside them, or inside lines that
repeat.  Two plain rules come first: fewer than ``MIN_WORDS`` words, or more
than half of the words inside repeated three-word windows.

A null or empty text has no words and fails.  A null document id is kept as it
is; repeated rows are judged alone, so they get equal results.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hirespark.llm.text_batches import RangeHash, TextSlice, Words, mix, repeated, text_slices, word_windows, words_of

MIN_WORDS = 50
#: Largest share of word characters inside repeated windows, by window length in words.
WINDOW_SHARES = {5: 0.15, 7: 0.13, 10: 0.10}
#: Largest share of word characters inside lines that repeat an earlier line.
LINE_SHARE = 0.20

_SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))

SCHEMA = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "base_failed boolean, kept boolean, repeated_window_share double, repeated_line_share double")


@dataclass
class Lines:
    """Lines with at least one word that equal an earlier line of their document."""

    start: np.ndarray
    end: np.ndarray
    document: np.ndarray


def repeated_lines(piece: TextSlice, words: Words) -> Lines:
    """Find every line that has a word and equals an earlier line of the same document."""
    data, offsets = piece.data, piece.offsets
    breaks = np.flatnonzero(data == 10)
    start = np.sort(np.concatenate([offsets[:-1], breaks + 1]))
    end = np.sort(np.concatenate([breaks, offsets[1:]]))
    has_word = np.searchsorted(words.start, end) > np.searchsorted(words.start, start)
    start, end = start[has_word], end[has_word]
    document = np.searchsorted(offsets, start, "right") - 1
    keys = RangeHash(data).of(start, end) ^ mix(document.astype(np.uint64) + np.uint64(1))
    order = np.argsort(keys, kind="stable")
    later = np.zeros(len(keys), bool)
    later[order[1:]] = keys[order[1:]] == keys[order[:-1]]
    return Lines(start[later], end[later], document[later])


def words_in_repeats(words: Words, n: int) -> np.ndarray:
    """True for each word inside an n-word window found twice or more in its document."""
    hashes, at = word_windows(words, n)
    document = np.searchsorted(words.first, at, "right").astype(np.uint64)
    at = at[repeated(hashes ^ mix(document))]
    edges = np.zeros(len(words.hashes) + 1, np.int64)
    np.add.at(edges, at, 1)
    np.add.at(edges, at + n, -1)
    return np.cumsum(edges[:-1]) > 0


def measure(piece: TextSlice) -> pa.RecordBatch:
    """One output row for each document of a slice."""
    words = words_of(piece, lower=False)
    n_docs = len(piece.offsets) - 1
    document = words.document()
    letters = np.zeros(len(piece.data) + 1, np.int64)
    np.cumsum((piece.data & 0xC0) != 0x80, out=letters[1:])
    letters_of_word = letters[words.end] - letters[words.start]

    def total(values, of=document):
        return np.bincount(of, weights=values, minlength=n_docs)

    n_words, word_chars = words.counts, total(letters_of_word)
    n_repeat = total(words_in_repeats(words, 3))
    lines = repeated_lines(piece, words)
    n_dup_lines = np.bincount(lines.document, minlength=n_docs)
    per_line = np.concatenate([[0], np.cumsum(letters_of_word)])
    line_chars = total(per_line[np.searchsorted(words.start, lines.end)]
                       - per_line[np.searchsorted(words.start, lines.start)], lines.document)
    letters_of_doc = np.maximum(word_chars, 1)
    excess, window_share = np.zeros(n_docs, bool), np.zeros(n_docs)
    for n, most in WINDOW_SHARES.items():
        share = total(letters_of_word * words_in_repeats(words, n)) / letters_of_doc
        excess |= share > most
        window_share = np.maximum(window_share, share)
    line_share = line_chars / letters_of_doc
    failed = (n_words < MIN_WORDS) | (100 * n_repeat > 50 * n_words)
    kept = ~failed & ~excess & (line_share <= LINE_SHARE)
    whole = [n_words, word_chars, piece.per_document(_SYMBOL[piece.data]), n_dup_lines, n_repeat]
    return pa.RecordBatch.from_arrays(
        [piece.rows.column("doc_id"), *(pa.array(x.astype(np.int64)) for x in whole),
         pa.array(failed), pa.array(kept), pa.array(window_share), pa.array(line_share)],
        names=[f.split()[0] for f in SCHEMA.split(", ")])


def judge_repetition(docs: DataFrame) -> DataFrame:
    """Measure repetition in every text of ``docs`` (doc_id, text) and decide which to keep."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(measure, text_slices(batches))

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(run, SCHEMA)
