"""Mix sources to target weights: whole copies first, then a Pareto order sample.

Every source gets a target in words.  A source whose target is at least its own
size takes that many whole copies of each document; the rest of the target is
drawn as an order sample.  Each document gets a rank, the odds of a random
number divided by its inclusion odds, and documents are taken in rank order
until the words are there.  The last one is taken in part, so a source meets
its target to the word.  Inclusion odds grow with a document's length, between
half and twice those of one of average length in its source, as longer texts
teach more context.

Random numbers are hashes of the document's id, text and a seed, so reruns
agree however the rows are split, also where ids are missing or repeat: only
rows equal in both can change places.

No source is sorted as a whole.  Ranks are first counted in ``BINS`` bins, and
only the documents of the bin in which the target is reached are put in order.

Null and empty texts have no words and are never taken.  A null source is a
source of its own.  A source with no words gets no target.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirespark.llm.text_batches import text_slices, word_edges
from hirespark.session import materialize

WEIGHTS = (5, 2, 1)     # by source in code-point order, null last, repeating
SHARE = 1.5             # words of the mix for each word of the documents
MOST_COPIES = 2
BINS = 1 << 16


def word_counts(docs: DataFrame, row: str | None = None) -> DataFrame:
    """doc_id, source, number of words and a digest of the text of every document, and its number ``row`` if named."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in text_slices(batches):
            start, _ = word_edges(piece.data, piece.offsets)
            size = np.diff(np.searchsorted(start, piece.offsets))
            yield pa.RecordBatch.from_arrays([*piece.rows.select(["doc_id", "source", "row", "digest"]).columns, pa.array(size)],
                                             names=["doc_id", "source", "row", "digest", "size"])

    return docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), F.lit(None).cast("long").alias("row")
                       if row is None else F.col(row).alias("row"), F.xxhash64("text").alias("digest"), "text").mapInArrow(
        run, "doc_id long, source string, row long, digest long, size long")


def source_targets(sizes: DataFrame, weights=WEIGHTS, share: float = SHARE, most: int = MOST_COPIES) -> DataFrame:
    """Size and target in words of every source.

    Targets share ``share`` times all words by weight; none is above ``most``
    times its source, and what a full source leaves is shared by the others.
    With sources in order of size for each weight, the full ones come first, so
    running sums give the level at which the rest are filled.
    """
    cycle = F.array(*(F.lit(float(w)) for w in weights))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.avg("size").alias("mean_size")).withColumn(
        "weight", F.get(cycle, place % len(weights)))
    order = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = share * F.sum("source_size").over(everything) - most * F.coalesce(F.sum("source_size").over(before), F.lit(0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    level = left / weight_left
    room = most * F.col("source_size") / F.col("weight")
    filled = sources.withColumn("level", level).withColumn("open", F.col("level") <= room)
    first_open = F.min(F.when(F.col("open"), F.struct(room, F.col("level")))).over(everything)["level"]
    target = F.least(F.col("weight") * F.coalesce(first_open, F.lit(float("inf"))), most * F.col("source_size").cast("double"))
    return filled.select("source", "source_size", "mean_size", target.alias("target"))


def order_rank(chance: Column, inclusion: Column, seed: int) -> Column:
    """Pareto rank squeezed into 0 to 1: random odds over inclusion odds, as a probability.

    ``chance`` is the share of its source that a document of average length
    stands for, and ``inclusion`` multiplies its odds for the document.
    """
    draw = (F.pmod(F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("digest")), F.lit(1 << 52)) + 0.5) / F.lit(float(1 << 52))
    rank = draw / (1 - draw) / (chance / (1 - chance) * inclusion)
    return rank / (1 + rank)


def mix_sources(docs: DataFrame, seed: int = 17, weights=WEIGHTS, share: float = SHARE,
                most: int = MOST_COPIES, row: str | None = None) -> DataFrame:
    """Words that the mix takes from every document of ``docs`` (doc_id, source, text).

    ``row`` names a column that numbers the rows, to be returned as ``row``, for
    callers that cannot tell rows by their ids.
    """
    sizes = materialize(word_counts(docs, row), "word-counts")
    targets = source_targets(sizes, weights, share, most)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rest = F.col("target") - F.col("copies") * F.col("source_size")
    plan = materialize(targets.withColumn("copies", whole).withColumn("rest", F.round(rest).cast("long")), "mix-targets")

    def of_source(frame: DataFrame, plan: DataFrame) -> DataFrame:
        plan = plan.withColumnRenamed("source", "source_")
        return frame.join(plan, F.col("source").eqNullSafe(F.col("source_")), "left").drop("source_")

    chance = F.col("rest") / F.greatest(F.col("source_size"), F.lit(1))
    inclusion = F.least(F.lit(2.0), F.greatest(F.lit(0.5), F.col("size") / F.greatest("mean_size", F.lit(1.0))))
    ranked = of_source(sizes, plan).withColumn(
        "rank", F.when((F.col("rest") > 0) & (F.col("rest") < F.col("source_size")), order_rank(chance, inclusion, seed))
        .otherwise(1.0)).withColumn("bin", F.least(F.floor(F.col("rank") * BINS), F.lit(BINS - 1)))

    bins = ranked.groupBy("source", "bin").agg(F.sum("size").alias("words"), F.first("rest").alias("rest"))
    so_far = Window.partitionBy("source").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    cuts = bins.withColumn("before", F.coalesce(F.sum("words").over(so_far), F.lit(0))).where(
        "before < rest and before + words >= rest").select("source", F.col("bin").alias("cut"), "before")
    ranked = of_source(ranked, cuts)

    in_order = Window.partitionBy("source").orderBy("rank", "doc_id", "digest").rowsBetween(Window.unboundedPreceding, -1)
    earlier = F.coalesce(F.sum("size").over(in_order), F.lit(0)) + F.col("before")
    last = ranked.where("bin = cut").withColumn(
        "sampled", F.greatest(F.lit(0), F.least(F.col("size"), F.col("rest") - earlier)))
    others = ranked.where("cut is null or bin <> cut").withColumn(
        "sampled", F.when(F.col("bin") < F.col("cut"), F.col("size")).otherwise(0))
    taken = (F.col("copies") * F.col("size") + F.col("sampled")).cast("long").alias("taken")
    return others.unionByName(last).select(*([] if row is None else ["row"]), "doc_id", "size", "source_size", "target", taken)
