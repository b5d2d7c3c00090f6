"""The history of every row, read from the backups.

Each snapshot shows which values an id had at its time.  Equal records of
snapshots that follow each other make one row of history, valid from the first
of them until the table's next snapshot after the last.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirespark.contracts import CONTRACTS
from hirespark.operators.joins import bounded_broadcast
from hirespark.sources.snapshots import aligned_records, snapshot_time

COLUMNS = ("id", "department", "job", "name", "datetime", "department_id", "job_id")


def backup_history(records: DataFrame) -> DataFrame:
    """One row for each table, set of values and unbroken run of snapshots that hold it; ``valid_to`` is null if it still holds."""
    table = F.regexp_extract("snapshot", "([^/]+)/[^/]+$", 1)
    snapshots = records.select("snapshot").distinct().select(
        "snapshot", table.alias("table_name"), snapshot_time(F.col("snapshot")).alias("taken_at"))
    # One row per snapshot of a table.
    in_time = Window.partitionBy("table_name").orderBy("taken_at", "snapshot")
    snapshots = snapshots.select("*", F.row_number().over(in_time).alias("place"), F.lead("taken_at").over(in_time).alias("next_at"))
    small = bounded_broadcast(snapshots)
    parts = []
    for name, contract in CONTRACTS.items():
        of_table = records.where(table == name)
        rows = aligned_records(of_table, contract, keep=["snapshot"]).join(small.select("snapshot", "place"), "snapshot")
        held = rows.groupBy(*contract.column_names).agg(F.collect_set("place").alias("places"))
        runs = held.select(*contract.column_names, F.explode(F.arrays_zip(
            F.expr("array_sort(filter(places, p -> not array_contains(places, p - 1)))").alias("first"),
            F.expr("array_sort(filter(places, p -> not array_contains(places, p + 1)))").alias("last"))).alias("run"))
        of_name = snapshots.where(F.col("table_name") == name)
        begins = of_name.select(F.col("place").alias("first"), F.col("taken_at").alias("valid_from"))
        ends = of_name.select(F.col("place").alias("last"), F.col("next_at").alias("valid_to"))
        dated = runs.select(*contract.column_names, "run.first", "run.last") \
            .join(bounded_broadcast(begins), "first").join(bounded_broadcast(ends), "last")
        parts.append(dated.drop("first", "last").withColumn("table_name", F.lit(name)))
    history = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return history.select("table_name", *COLUMNS, "valid_from", "valid_to")


# Reference SQL (DuckDB): the same history from gaps in the numbers of a row's snapshots.
BACKUP_HISTORY_SQL = r"""
WITH snaps AS (
  SELECT *, row_number() OVER (PARTITION BY t ORDER BY taken) AS place, lead(taken) OVER (PARTITION BY t ORDER BY taken) AS next_at
  FROM (SELECT DISTINCT snapshot, regexp_extract(snapshot, '([^/]+)/[^/]+$', 1) AS t,
               strptime(regexp_extract(snapshot, '_(\d{4}(_\d{2}){5})\.avro$', 1), '%Y_%m_%d_%H_%M_%S') AS taken
        FROM snapshot_records)
),
held AS (
  SELECT DISTINCT t AS table_name, place, TRY_CAST(json_extract_string(record, '$.id') AS BIGINT) AS id,
         CASE WHEN t = 'departments' THEN json_extract_string(record, '$.department') END AS department,
         CASE WHEN t = 'jobs' THEN json_extract_string(record, '$.job') END AS job,
         CASE WHEN t = 'hired_employees' THEN json_extract_string(record, '$.name') END AS name,
         CASE WHEN t = 'hired_employees' THEN json_extract_string(record, '$.datetime') END AS datetime,
         CASE WHEN t = 'hired_employees' THEN TRY_CAST(json_extract_string(record, '$.department_id') AS BIGINT) END AS department_id,
         CASE WHEN t = 'hired_employees' THEN TRY_CAST(json_extract_string(record, '$.job_id') AS BIGINT) END AS job_id
  FROM snapshot_records JOIN snaps USING (snapshot)
),
runs AS (
  SELECT *, place - row_number() OVER (PARTITION BY table_name, id, department, job, name, datetime, department_id, job_id
                                       ORDER BY place) AS run
  FROM held
),
edges AS (
  SELECT table_name, id, department, job, name, datetime, department_id, job_id, min(place) AS first, max(place) AS last
  FROM runs GROUP BY table_name, id, department, job, name, datetime, department_id, job_id, run
)
SELECT table_name, id, department, job, name, datetime, department_id, job_id, a.taken AS valid_from, b.next_at AS valid_to
FROM edges JOIN snaps a ON a.t = table_name AND a.place = first JOIN snaps b ON b.t = table_name AND b.place = last"""
