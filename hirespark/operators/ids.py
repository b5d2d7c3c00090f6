"""Dense identity ids in a total order, independent of partitioning.

A global ``row_number()`` would pull every row through one task.  Instead the
rows are range-partitioned on the order key and sorted within each partition;
``monotonically_increasing_id`` then encodes (partition, position).  The small
table of per-partition counts (one row per partition) gives each partition's
offset, so every row's id is ``start + rows before its partition + position``,
which equals ``start + its rank`` however the rows were split.  The ranged
rows are written once to the shared checkpoint folder first, so the counts and
the positions come from the same materialised split even if a task is rerun.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirespark.session import materialize

_POS_BITS = 33
ROWS_PER_TASK = 500_000


def assign_dense_ids(df: DataFrame, order: list[str], start, id_col: str = "id", rows: int | None = None) -> DataFrame:
    """Number rows ``start + 1, start + 2, ...`` in ``order`` (which must be a unique key).

    ``start`` is an int or a scalar Column (for example a scalar subquery of
    the target table's maximum id).  ``rows``, the number of rows if the caller
    knows it, sets the number of ranges, so a task's share stays level as the
    input grows.
    """
    n = -(-(df.count() if rows is None else rows) // ROWS_PER_TASK)
    ranged = materialize(df.repartitionByRange(max(1, n), *order)
                         .sortWithinPartitions(*order)
                         .withColumn("__mid", F.monotonically_increasing_id()), "dense-ids")
    pid = F.shiftright(F.col("__mid"), _POS_BITS)
    pos = F.col("__mid").bitwiseAND(F.lit((1 << _POS_BITS) - 1))
    counts = ranged.groupBy(pid.alias("__pid")).agg(F.count(F.lit(1)).alias("__n"))
    # One row per partition: a single-task running sum over at most n rows.
    offsets = counts.select(
        "__pid",
        F.coalesce(F.sum("__n").over(Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("__off"))
    start_col = start if isinstance(start, Column) else F.lit(start)
    out = ranged.join(F.broadcast(offsets), pid == F.col("__pid"))
    out = out.withColumn(id_col, (F.coalesce(start_col, F.lit(0)) + F.col("__off") + pos + 1).cast("bigint"))
    return out.drop("__mid", "__pid", "__off")


def running_total(units: DataFrame, order: list[str], amounts: list[str]) -> DataFrame:
    """For every row of ``units``, the sums of ``amounts`` over all rows before it in ``order`` (a unique key).

    Rows are numbered first, then summed within blocks of ``ROWS_PER_TASK``
    numbers; a small table of block totals gives each block its start.  The
    sums are null-free and named ``<amount>_before``.
    """
    numbered = assign_dense_ids(units, order, 0, id_col="__seq") \
        .withColumn("__block", F.floor((F.col("__seq") - 1) / F.lit(ROWS_PER_TASK)))
    earlier = Window.orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy("__block").orderBy("__seq").rowsBetween(Window.unboundedPreceding, -1)
    totals = numbered.groupBy("__block").agg(*[F.sum(a).alias(a) for a in amounts])
    # One row per block.
    starts = totals.select("__block", *[F.sum(a).over(earlier).alias(f"__start_{a}") for a in amounts])
    return numbered.join(F.broadcast(starts), "__block").select(*units.columns, *[
        (F.coalesce(f"__start_{a}", F.lit(0)) + F.coalesce(F.sum(a).over(inside), F.lit(0))).alias(f"{a}_before")
        for a in amounts])


def assign_ids_by_unit(rows: DataFrame, units: DataFrame, unit: str, within: str, id_col: str = "id") -> DataFrame:
    """Dense ids when rows come in small ordered units (such as insert batches).

    ``units`` has one row per unit with ``first_id``, the id of its first row.
    A unit must be small enough for one task, which holds for insert batches
    (at most 1,000 rows each).
    """
    rank = F.row_number().over(Window.partitionBy(unit).orderBy(within))
    ranked = rows.withColumn("__rank", rank).join(units.select(unit, "first_id"), unit)
    return ranked.withColumn(id_col, (F.col("first_id") + F.col("__rank") - 1).cast("bigint")).drop("__rank", "first_id")
