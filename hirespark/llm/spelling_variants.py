"""Spelling variants: words one edit apart, each led to its most frequent form.

``near_words`` finds all pairs of words that differ by one inserted, deleted or
replaced character.  Two such words agree either before or after the middle of
the shorter one, so words meet only those that share that half.  Each group of
words with an equal half is sorted, and an edit matrix runs down the sorted
list: words with a common prefix share the matrix rows of that prefix, of each
row only the three cells around the diagonal are kept, and a range of words is
skipped as soon as its shared prefix is two edits away.  All words of a group
are looked up together, one numpy pass for each character.

Groups with over ``MOST_WORDS`` words are split by halving the part in which
the edit may lie, so no group is bound to one task however the words are
distributed, and no pair is lost.

Words are compared by code point.  Null texts have no words, and a null id
counts as an empty one.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirespark.operators.joins import bounded_broadcast
from hirespark.session import materialize

RUN = re.compile("[A-Za-zÀ-ÿ]+")
MIN_LENGTH = 5
MIN_COUNT = 3
SLIP_EVERY = 97          # one in so many runs loses a character
MOST_WORDS = 20_000      # in a group; more than a group can hold whose words differ in one place
WORDS_AT_ONCE = 4_096    # looked up together
FLUSH_WORDS = 200_000


def slipped(run: str, checksum: int, every: int = SLIP_EVERY) -> str:
    """``run`` without one character if ``every`` divides the checksum."""
    if checksum % every:
        return run
    at = checksum % len(run)
    return run[:at] + run[at + 1:]


def word_counts(docs: DataFrame, every: int = SLIP_EVERY, min_length: int = MIN_LENGTH,
                min_count: int = MIN_COUNT) -> DataFrame:
    """Words of at least ``min_length`` letters that occur ``min_count`` times: columns word, n.

    A-Z are lower-cased.  Slips of the pen are put in by a checksum of the
    document id and the run, so they are the same in every run of the job.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                start = zlib.crc32(f"{'' if doc_id is None else doc_id}:".encode())
                lowered = (text.as_py() or "").encode().lower().decode()   # of bytes, so only A-Z change
                for word, n in Counter(RUN.findall(lowered)).items():
                    word = slipped(word, zlib.crc32(word.encode(), start), every)
                    if len(word) >= min_length:
                        counts[word] += n
                if len(counts) >= FLUSH_WORDS:
                    yield pa.RecordBatch.from_pydict({"word": list(counts), "n": list(counts.values())})
                    counts.clear()
        yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())],
                                         names=["word", "n"])

    found = docs.select("doc_id", "text").mapInArrow(run, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _with_keys(parts: DataFrame) -> DataFrame:
    """Add the text outside the part [low, high) of a word of ``shorter`` letters, and the text within.

    Words of ``shorter`` letters and of one more meet if they agree outside the part.
    """
    return parts.selectExpr(
        "word", "n", "shorter", "low", "high",
        "concat_ws(' ', shorter, low, high, left(word, low), right(word, shorter - high)) key",
        "substring(word, low + 1, length(word) - low - (shorter - high)) part")


def _halved(parts: DataFrame) -> DataFrame:
    return parts.selectExpr("word", "n", "shorter", "low", "high", "explode(array(true, false)) first",
                            "(low + high) div 2 middle").selectExpr(
        "word", "n", "shorter", "if(first, low, middle) low", "if(first, middle, high) high")


def comparison_groups(words: DataFrame, most_words: int = MOST_WORDS) -> DataFrame:
    """Every word once for each group in which it may meet words one edit apart."""
    todo = words.selectExpr("word", "n", "explode(array(length(word) - 1, length(word))) shorter").where("shorter > 0") \
        .selectExpr("*", "0 low", "shorter high")
    todo, done = _with_keys(_halved(todo).where("low < high")), None
    while True:
        large = materialize(todo.groupBy("key").agg(F.count("*").alias("size"), F.first("high").alias("h"), F.first("low").alias("l"))
                            .where((F.col("size") > most_words) & (F.col("h") - F.col("l") > 1)).select("key"), "large-groups")
        if large.isEmpty():
            return todo if done is None else done.unionByName(todo)
        large = bounded_broadcast(large)
        small = todo.join(large, "key", "left_anti")
        done = small if done is None else done.unionByName(small)
        todo = _with_keys(_halved(todo.join(large, "key", "left_semi")))


def sorted_list_neighbours(groups: np.ndarray, parts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs (row, other row) one edit apart, and whether the shorter is the beginning of the longer.

    Rows are sorted by group and then by part; parts of a group are distinct.
    """
    size = len(parts)
    length = np.fromiter(map(len, parts), np.int64, size)
    first = np.cumsum(length) - length
    letters = np.frombuffer("".join(parts).encode("utf-32-le") + bytes(8), np.uint32).astype(np.int64)

    # Letters that each row shares with the one before it; -1 where a group starts.
    shared = np.full(size + 1, -1)
    same = np.flatnonzero(groups[1:] == groups[:-1]) + 1
    shared[same], depth = 0, 0
    while len(same):
        same = same[(length[same - 1] > depth) & (length[same] > depth)]
        same = same[letters[first[same - 1] + depth] == letters[first[same] + depth]]
        depth += 1
        shared[same] = depth
    edges = np.flatnonzero(shared < 0)      # group starts, and the end of the list
    of_group = np.searchsorted(edges, np.arange(size), "right") - 1
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool))]
    for start in range(0, size, WORDS_AT_ONCE):
        row = np.arange(start, min(size, start + WORDS_AT_ONCE))
        low, high = edges[of_group[row]], edges[of_group[row] + 1]    # the range of words with the prefix reached
        cells = np.tile(np.array([2, 0, 1]), (len(row), 1))           # edits to the row's first depth - 1, depth, depth + 1 letters
        equal, depth = np.ones(len(row), bool), 0
        while len(row):
            # A word that ends here is the first of its range.
            ends = np.flatnonzero(length[low] == depth)
            gap = length[row[ends]] - depth + 1
            near = (gap >= 0) & (gap <= 2)
            near[near] = cells[ends[near], gap[near]] == 1
            hit = ends[near]
            found.append((row[hit], low[hit], equal[hit]))
            # Cut every range where the next letter changes.
            cuts = np.flatnonzero(shared[:size] <= depth)
            begin = np.searchsorted(cuts, low)
            pieces = np.searchsorted(cuts, high) - begin
            state = np.repeat(np.arange(len(row)), pieces)
            at = np.arange(len(state)) - np.repeat(np.cumsum(pieces) - pieces, pieces) + begin[state]
            new_low = cuts[at]
            new_high = np.minimum(np.append(cuts, size)[at + 1], high[state])
            open_ = length[new_low] > depth
            state, new_low, new_high = state[open_], new_low[open_], new_high[open_]
            letter, own = letters[first[new_low] + depth], row[state]

            def differs(place: int) -> np.ndarray:
                inside = (place >= 0) & (place < length[own])
                return np.where(inside, letters[np.minimum(first[own] + max(place, 0), len(letters) - 1)] != letter, 2)

            before = cells[state]
            left = np.minimum(before[:, 0] + differs(depth - 1), before[:, 1] + 1)
            here = np.minimum(np.minimum(before[:, 1] + differs(depth), before[:, 2] + 1), left + 1)
            right = np.minimum(before[:, 2] + differs(depth + 1), here + 1)
            cells = np.stack([left, here, right], 1)
            # The longer one goes on where the shorter one ended, so equality is kept past the row's last letter.
            equal = equal[state] & ((differs(depth) == 0) | (length[own] == depth))
            alive = cells.min(1) <= 1
            row, low, high, cells, equal = own[alive], new_low[alive], new_high[alive], cells[alive], equal[alive]
            depth += 1
    return tuple(np.concatenate(c) for c in zip(*found))


def near_words(words: DataFrame, most_words: int = MOST_WORDS) -> DataFrame:
    """All pairs of ``words`` (word, n) one edit apart, in both directions: columns word, near, near_n.

    Words must be distinct and not empty.
    """

    def neighbours(rows: pa.Table) -> pa.RecordBatch:
        keys = rows.column("key").combine_chunks().dictionary_encode().indices.to_numpy()
        row, other, begins = sorted_list_neighbours(keys, rows.column("part").to_pylist())
        length = pc.utf8_length(rows.column("word")).to_numpy()
        shorter, high = rows.column("shorter").to_numpy()[row], rows.column("high").to_numpy()[row]
        # Two words of the greater length belong to another group, and so does a letter added at the end of the part.
        keep = (np.minimum(length[row], length[other]) == shorter) & ~(begins & (length[row] != length[other]) & (high < shorter))
        row, other = row[keep], other[keep]
        word, n = rows.column("word").combine_chunks(), rows.column("n").combine_chunks()
        return pa.RecordBatch.from_arrays([word.take(pa.array(row)), word.take(pa.array(other)), n.take(pa.array(other))],
                                          names=["word", "near", "near_n"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = batch.column("key")
            whole = pc.index(keys, keys[-1]).as_py()      # rows before the last group, which may go on
            if whole or held and held[-1].column("key")[-1] != keys[0]:
                yield neighbours(pa.Table.from_batches([*held, batch.slice(0, whole)]))
                held = []
            held.append(batch.slice(whole))
        if held:
            yield neighbours(pa.Table.from_batches(held))

    groups = comparison_groups(words, most_words).repartition("key").sortWithinPartitions("key", "part")
    return groups.mapInArrow(run, "word string, near string, near_n long")


def spelling_forms(words: DataFrame, lead: int = 2, most_words: int = MOST_WORDS) -> DataFrame:
    """Every word of ``words`` (word, n) with its form and root.

    A word's form is its most frequent near word, the first in code-point order
    of equals, if that occurs at least ``lead`` times (over 1) as often as the
    word; its root is reached by going on from form to form.  Columns: word,
    form, root, n, n_near, form_n.
    """
    words = materialize(words, "words")
    best = near_words(words, most_words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best"))
    is_form = -F.col("best.order") >= lead * F.col("n")
    forms = materialize(words.join(best, "word", "left").select(
        "word", F.when(is_form, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, -F.col("best.order")).alias("form_n")), "word-forms")
    # Each round doubles the steps taken; counts at least double with each step, so few rounds are needed.
    steps = forms.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("further"))
        longer = materialize(steps.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root"),
                                                                      F.col("further").isNotNull().alias("moved")), "word-roots")
        steps = longer.select("word", "root")
        if longer.where("moved").isEmpty():
            break
    return forms.join(steps, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
