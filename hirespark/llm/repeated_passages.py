"""Remove passages that stand more than once in the corpus, byte for byte.

A byte goes if any string of ``WINDOW`` bytes that covers it also starts
somewhere else, in the same document or another.  Overlapping occurrences
count, and strings are judged on the input, not on what is left.

1. Each string of ``WINDOW`` bytes is filed under its anchor, the ``ANCHOR``
   bytes with the smallest hash in it.  Equal strings have equal anchors at
   equal places.  Neighbouring strings with one anchor form a piece.
2. Pieces with equal bytes are counted; all strings in a repeated piece are
   repeated.
3. Different pieces with one anchor are compared column by column.  They are
   lined up at the anchor, and from the last column to the first each round puts
   one more byte in front of every piece, re-sorts the pieces from the order of
   the round before, and updates the common prefix of neighbours.  This is the
   column-wise construction of a multi-string Burrows-Wheeler transform with
   its common prefixes; the sorted shuffle files that Spark reads in sequence
   take the place of external files.
4. The strings of an anchor with more than ``CROWDED`` different pieces are
   counted one by one instead, so no anchor has to fit into a task.

Null and empty texts stay empty.  Repeated rows repeat each other, so all but
texts shorter than ``WINDOW`` bytes are removed from all of them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirespark.llm.text_batches import RangeHash, signed, text_slices
from hirespark.session import materialize

WINDOW = 200            # bytes
ANCHOR = 32             # bytes
SEGMENT = 1 << 21       # window starts that are looked at together
TOGETHER = 50_000       # pieces that are sorted together, more if one anchor has more
CROWDED = 200_000       # different pieces of one anchor that are still compared in one task

PIECE = "start int, windows int, lead int, anchor long, same long"


def pieces_of(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Pieces of some documents: start, number of windows, anchor's place in the first, anchor hash, hash of all bytes."""
    places = np.uint64((1 << 22) - 1)
    for low in range(0, len(data), SEGMENT):
        part = data[low: low + SEGMENT + WINDOW - 1]
        n = len(part) - WINDOW + 1
        if n <= 0:
            return
        hashes = RangeHash(part)
        grams = hashes.of(slice(0, len(part) - ANCHOR + 1), slice(ANCHOR, len(part) + 1))
        least, span, wide = (grams & ~places) | np.arange(len(grams), dtype=np.uint64), 1, WINDOW - ANCHOR + 1
        while 2 * span <= wide:
            least = np.minimum(least[:-span], least[span:])
            span *= 2
        least = np.minimum(least[: n], least[wide - span: wide - span + n])
        anchor = (least & places).astype(np.int64)
        # A window that would run past the end of its document is none.
        edges = np.zeros(n + 1, np.int64)
        ends = offsets[1:] - low
        np.add.at(edges, np.clip(np.maximum(ends - WINDOW + 1, offsets[:-1] - low), 0, n), 1)
        np.add.at(edges, np.clip(ends, 0, n), -1)
        valid = np.cumsum(edges[:-1]) == 0
        fresh = np.append(True, (anchor[1:] != anchor[:-1]) | ~valid[:-1])
        start = np.flatnonzero(valid & fresh)
        stop = np.flatnonzero(valid & np.append(fresh[1:] | ~valid[1:], True)) + 1
        yield low + start, stop - start, anchor[start] - start, signed(grams[anchor[start]]), signed(hashes.of(start, stop + WINDOW - 1))


def find_pieces(texts: DataFrame) -> DataFrame:
    """All pieces of ``texts`` (text_key, text), with starts counted from the document's first byte."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in text_slices(batches):
            for start, *rest in pieces_of(piece.data, piece.offsets):
                document = np.searchsorted(piece.offsets, start, "right") - 1
                numbers = [start - piece.offsets[document], *rest]
                types = [pa.int32()] * 3 + [pa.int64()] * 2
                yield pa.RecordBatch.from_arrays(
                    [piece.rows.column("text_key").take(pa.array(document)), *(pa.array(x).cast(t) for x, t in zip(numbers, types))],
                    names=["text_key", *(f.split()[0] for f in PIECE.split(", "))])

    return texts.mapInArrow(run, f"text_key binary, {PIECE}")


def shared_windows(anchor: np.ndarray, lead: np.ndarray, windows: np.ndarray, data: np.ndarray,
                   first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(piece, window) numbers of the windows that two or more different pieces of one anchor hold.

    ``data[first[i]:]`` are the bytes of piece i.  ``order`` ranks the pieces
    by anchor and by their bytes from the present column on; ``common`` is the
    length of the prefix that each shares with the one before it.
    """
    group = np.unique(anchor, return_inverse=True)[1]
    end = windows - 1 + WINDOW - lead            # column after the last, counted from the anchor
    zero = first + lead                          # where column 0 is stored
    order, common = np.zeros(0, np.int64), np.zeros(0, np.int64)
    by_end = np.argsort(end, kind="stable")
    ends = end[by_end]
    pieces, places = [], []
    for column in range(int(end.max()) - 1, -int(lead.max()) - 1, -1):
        new = by_end[np.searchsorted(ends, column + 1): np.searchsorted(ends, column + 1, "right")]
        if len(new):
            # A piece that ends here shares nothing yet and stands before the others of its anchor.
            place = np.argsort(np.concatenate([group[new] * 2, group[order] * 2 + 1]), kind="stable")
            order = np.concatenate([new, order])[place]
            common = np.concatenate([np.zeros(len(new), np.int64), common])[place]
        open_ = column >= -lead[order]
        if not open_.all():
            # What a closed piece shared with the one before it limits what the next one shares with that.
            starts = np.flatnonzero(open_)
            low = np.append(0, starts[:-1] + 1)
            common = np.minimum.reduceat(np.append(common, 0), np.stack([low, starts + 1], 1).ravel())[::2] if len(starts) else common[:0]
            order = order[starts]
        if not len(order):
            continue
        value = group[order] * 256 + data[zero[order] + column]
        rank = np.argsort(value, kind="stable")
        value, order = value[rank], order[rank]
        alike = np.flatnonzero(value[1:] == value[:-1]) + 1
        longer = np.zeros(len(order), np.int64)
        if len(alike):
            between = np.stack([rank[alike - 1] + 1, rank[alike] + 1], 1).ravel()
            longer[alike] = np.minimum.reduceat(np.append(common, 0), between)[::2] + 1
        common = longer
        whole = common >= WINDOW
        whole[:-1] |= whole[1:]
        pieces.append(order[whole])
        places.append(column + lead[order[whole]])
    return np.concatenate(pieces), np.concatenate(places)


_RUNS = "anchor long, same long, skip int, windows int"


def runs_of(anchor, same, piece: np.ndarray, window: np.ndarray) -> pa.RecordBatch:
    """Runs of neighbouring windows as rows of ``_RUNS``."""
    order = np.lexsort((window, piece))
    piece, window = piece[order], window[order]
    fresh = np.flatnonzero(np.append(True, (piece[1:] != piece[:-1]) | (window[1:] != window[:-1] + 1))) if len(piece) else order
    size = np.diff(np.append(fresh, len(piece)))
    return pa.RecordBatch.from_arrays(
        [pa.array(anchor[piece[fresh]]), pa.array(same[piece[fresh]]), pa.array(window[fresh].astype(np.int32)), pa.array(size.astype(np.int32))],
        names=[f.split()[0] for f in _RUNS.split(", ")])


def compare_pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shared windows of pieces that arrive sorted by anchor."""

    def compare(table: pa.Table) -> pa.RecordBatch:
        columns = {c: table.column(c).to_numpy() for c in ("anchor", "same", "lead", "windows")}
        text = table.column("bytes").combine_chunks()
        first = np.frombuffer(text.buffers()[1], np.int32)[text.offset: text.offset + len(text)].astype(np.int64)
        data = np.frombuffer(text.buffers()[2], np.uint8)
        found = shared_windows(columns["anchor"], columns["lead"].astype(np.int64), columns["windows"].astype(np.int64), data, first)
        return runs_of(columns["anchor"], columns["same"], *found)

    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= TOGETHER:
            table = pa.Table.from_batches(held)
            anchor = table.column("anchor").to_numpy()
            complete = int(np.searchsorted(anchor, anchor[-1]))  # the last anchor may go on in the next batch
            if complete:
                yield compare(table.slice(0, complete))
                held = table.slice(complete).to_batches()
    if sum(b.num_rows for b in held):
        yield compare(pa.Table.from_batches(held))


def cut_pieces(rows: DataFrame) -> DataFrame:
    """Bytes of the wanted pieces of each text; of crowded anchors, the hash of every window instead."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["anchor", "same", "lead", "windows", "bytes", "hashes"]
        for piece in text_slices(batches):
            out = []
            for i, wanted in enumerate(piece.rows.column("wanted").to_pylist()):
                data = piece.data[piece.offsets[i]: piece.offsets[i + 1]]
                for p in wanted:
                    own = data[p["start"]: p["start"] + p["windows"] + WINDOW - 1]
                    hashes = None
                    if p["crowded"]:
                        hashes = signed(RangeHash(own).of(slice(0, p["windows"]), slice(WINDOW, len(own) + 1)))
                    out.append((p["anchor"], p["same"], p["lead"], p["windows"], None if p["crowded"] else own.tobytes(), hashes))
            types = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary(), pa.list_(pa.int64())]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out) if out else [[]] * 6, types)], names=names)

    return rows.select("text", "wanted").mapInArrow(
        run, "anchor long, same long, lead int, windows int, bytes binary, hashes array<long>")


def repeated_runs(texts: DataFrame, pieces: DataFrame) -> DataFrame:
    """Runs of repeated windows within each distinct piece: anchor, same, skip, windows."""
    kinds = pieces.groupBy("anchor", "same").agg(
        F.count("*").alias("n"), F.min(F.struct("text_key", "start", "windows", "lead")).alias("one"))
    kinds = materialize(kinds, "piece-kinds")
    whole = kinds.where("n > 1").selectExpr("anchor", "same", "0 skip", "one.windows windows")
    mixed = kinds.groupBy("anchor").agg(F.count("*").alias("kinds"), F.min("n").alias("least")).where("kinds > 1 and least = 1")
    wanted = kinds.join(mixed, "anchor").groupBy("one.text_key").agg(F.collect_list(F.struct(
        "anchor", "same", "one.start", "one.windows", "one.lead", (F.col("kinds") > CROWDED).alias("crowded"))).alias("wanted"))
    cut = materialize(cut_pieces(texts.join(wanted, "text_key").dropDuplicates(["text_key"])), "piece-bytes")
    compared = cut.where("bytes is not null").repartition("anchor").sortWithinPartitions("anchor").mapInArrow(compare_pieces, _RUNS)
    single = cut.where("hashes is not null").select("anchor", "same", F.posexplode("hashes").alias("skip", "window"))
    often = single.groupBy("anchor", "window").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    counted = single.join(often, ["anchor", "window"]).select("anchor", "same", "skip", F.lit(1).alias("windows"))
    return whole.unionByName(compared).unionByName(counted)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Sizes and remaining bytes of every document in ``docs`` (doc_id, text) without its repeated passages."""
    docs = docs.selectExpr("cast(doc_id as long) doc_id", "coalesce(text, '') text").withColumn("text_key", F.unhex(F.md5("text")))
    texts = docs.select("text_key", "text")
    pieces = materialize(find_pieces(texts), "pieces")
    runs = repeated_runs(texts, pieces)
    spans = pieces.drop("windows").join(runs, ["anchor", "same"]).groupBy("text_key").agg(
        F.collect_set(F.struct((F.col("start") + F.col("skip")).alias("start"), "windows")).alias("spans"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in text_slices(batches):
            rows = []
            for i, spans in enumerate(piece.rows.column("spans").to_pylist()):
                data = piece.data[piece.offsets[i]: piece.offsets[i + 1]]
                edges = np.zeros(len(data) + 2, np.int64)
                if spans:
                    start, windows = np.array([(s["start"], s["windows"]) for s in spans]).T
                    np.add.at(edges, start + 1, 1)
                    np.add.at(edges, start + windows + WINDOW, -1)
                gone = np.cumsum(edges)[:-1] > 0
                rows.append((len(data), int(gone.sum()), int((gone[1:] & ~gone[:-1]).sum()), sha256(data[~gone[1:]].tobytes()).hexdigest()))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64()] * 3 + [pa.string()])]
            yield pa.RecordBatch.from_arrays([piece.rows.column("doc_id"), *columns],
                                             names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    return docs.join(spans, "text_key", "left").select("doc_id", "text", "spans").mapInArrow(
        run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
