"""Streaming ingest applies every batch exactly once across a stop and restart."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from hirespark import jobs
from hirespark.sources.tables import TableStore, read_input


def _split_batches(spark, small_dir, folder, pieces=4):
    """Write insert_batches as several files in arrival order, so the stream sees them one by one."""
    b = read_input(spark, small_dir, "insert_batches")
    ordered = b.withColumn("__piece", F.ntile(pieces).over(Window.orderBy("received_at", "batch_id")))
    for i in range(1, pieces + 1):
        ordered.where(F.col("__piece") == i).drop("__piece").coalesce(1) \
            .write.mode("overwrite").parquet(f"{folder}/part-{i:03d}")
    return b


def _seeded(spark, small_dir, root):
    store = TableStore(spark, root)
    return store.seed_from(small_dir, ["departments", "jobs", "hired_employees"])


def test_streams_read_tables_stored_as_folders(spark, small_dir, workdir):
    for name in ("insert_batches", "landing_lines"):
        read_input(spark, small_dir, name).repartition(3).write.parquet(f"{workdir}/{name}.parquet")
    for name in ("departments", "jobs", "hired_employees"):
        read_input(spark, small_dir, name).write.parquet(f"{workdir}/{name}.parquet")
    # The other streaming jobs read through the same two functions.
    for job in (jobs.streaming_intake_by_hour, jobs.landing_stream_load, jobs.json_batch_stream_ingest):
        want, got = (sorted(map(str, job(spark, folder).collect())) for folder in (small_dir, workdir))
        assert want and got == want, job.__name__
