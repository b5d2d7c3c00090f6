"""Session helpers: a tuned SparkSession and the shared checkpoint folder."""

from __future__ import annotations

import atexit
import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Copies that ``materialize`` wrote and nobody removed yet: those of the run in progress, and all others.
_of_run: ContextVar[list | None] = ContextVar("staged copies of the run", default=None)
_left: list = []


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "hirespark", extra: dict | None = None) -> SparkSession:
    """A session with adaptive execution on, UTC time and the UI off."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must point at storage every executor can reach;
    it is read from the session and never replaced here.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(or call ensure_checkpoint_dir for local runs)")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the configured checkpoint folder, or ``fallback`` when none is set."""
    if not (spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()):
        os.makedirs(fallback, exist_ok=True)
        spark.sparkContext.setCheckpointDir(fallback)
    return checkpoint_root(spark)


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def _on_file_system(spark: SparkSession, path: str) -> tuple:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def folder_exists(spark: SparkSession, path: str) -> bool:
    files, path = _on_file_system(spark, path)
    return files.exists(path)


def made_folder(spark: SparkSession, path: str) -> tuple:
    """A handle on a folder that the caller is about to write, for ``remove_folders``."""
    return _on_file_system(spark, path)


def remove_folders(folders: list[tuple]) -> None:
    """Delete folders that this process made and nothing reads any more."""
    while folders:
        files, path = folders.pop()
        files.delete(path, True)


@atexit.register
def _remove_leftovers() -> None:
    try:
        remove_folders(_left)
    except Exception:  # the JVM is gone already
        _left.clear()


@contextmanager
def staged_run() -> Iterator[None]:
    """Remove the copies that ``materialize`` writes inside this block when it ends.

    For jobs that write their results: no DataFrame that reads a staged copy
    may be used after the block.
    """
    outer = _of_run.set([])
    try:
        yield
    finally:
        made = _of_run.get()
        _of_run.reset(outer)
        remove_folders(made)


def materialize(df: DataFrame, purpose: str = "stage") -> DataFrame:
    """Write ``df`` once as Parquet under the shared checkpoint folder and read it back.

    This cuts the lineage like ``checkpoint()`` does, so later branches and
    task retries read the same rows instead of recomputing them, but it
    computes the rows in a single pass and stores them columnar, so a reader
    that needs a few columns reads only those.  The copy is removed at the end
    of the enclosing ``staged_run``, or else when the process ends.
    """
    spark = df.sparkSession
    path = scratch_folder(spark, f"stage-{purpose}")
    made = _of_run.get()
    (_left if made is None else made).append(made_folder(spark, path))
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
