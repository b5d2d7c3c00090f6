"""The rejects sink: rejected rows kept as data, with their reasons.

Every rejected row is kept as JSON in a folder partitioned by target table,
stamped with ``rejected_at``, whether or not its batch or file later loads.
Schema: table_name, unit (batch id or file path), idx, row_data, reason (array
of codes), rejected_at.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

REJECTS = "rejects"  # the log of a table store that holds them
REJECT_SCHEMA = "unit STRING, idx BIGINT, row_data STRING, reason ARRAY<STRING>, rejected_at TIMESTAMP, table_name STRING"


def write_rejects(rejects: DataFrame, root: str) -> None:
    """Append rejects (table_name, unit, idx, row_data, reason) to the folder at ``root``.

    Rows that have a time of rejection already keep it.
    """
    at = F.col("rejected_at") if "rejected_at" in rejects.columns else F.current_timestamp()
    rejects.select("unit", F.col("idx").cast("bigint").alias("idx"), "row_data", "reason", at.alias("rejected_at"),
                   "table_name").write.mode("append").partitionBy("table_name").json(root)


def read_rejects(spark: SparkSession, root: str, files: list[str] | None = None) -> DataFrame:
    """All rejects below ``root``, or those in ``files``, which lie there."""
    return spark.read.schema(REJECT_SCHEMA).option("basePath", root).json(files or root) \
        .select("unit", "idx", "row_data", "reason", "rejected_at", "table_name")
