"""Migrate landing files into new, empty tables.

Landing files name departments and jobs by the ids of the system they come
from.  A migration gives every row a new id and leads hires to the departments
and jobs that their files meant.  Unlike a load into tables in use it voids no
file: only the lines that cannot be stored are set aside.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirespark.contracts import CONTRACTS, HIRED_EMPLOYEES, TableContract
from hirespark.operators.ids import assign_dense_ids
from hirespark.operators.joins import lookup
from hirespark.plans.csv_load import LOAD_ORDER
from hirespark.session import materialize, staged_run
from hirespark.sources.batches import spread
from hirespark.sources.landing import parse_lines, select_files
from hirespark.sources.rejects import REJECTS

ORIGINS = "hire_origins"  # the log of a table store that holds where each migrated hire came from
ORIGIN_SCHEMA = "path STRING, line_no BIGINT, id BIGINT, name STRING, datetime STRING, department STRING, job STRING"


def _line_reasons(contract: TableContract) -> Column:
    """Why a parsed line cannot be stored whatever the other tables hold."""
    causes = []
    for spec in contract.insert_specs:
        causes.append(F.when(F.col(f"{spec.name}__text").isNull(), F.lit(f"null_value:{spec.name}")))
        if spec.max_length:
            causes.append(F.when(F.length(f"{spec.name}__text") > spec.max_length, F.lit(f"too_long:{spec.name}")))
    return F.when(F.col("malformed"), F.array(F.lit("malformed_csv"))).otherwise(F.array_compact(F.array(*causes)))


def _judged(lines: DataFrame, name: str, contract: TableContract) -> DataFrame:
    parsed = parse_lines(select_files(spread(lines, "path", "line_no"), name), contract)
    return materialize(parsed.select("path", "line_no", "line", *contract.column_names, _line_reasons(contract).alias("reason")),
                       f"migrated-{contract.name}")


def migrate_landing_files(lines: DataFrame, store, run_id: str) -> DataFrame:
    """Fill the empty tables of ``store`` from landing lines; one row per stored hire with the names it refers to.

    Departments and jobs are stored first.  If several have one id in their
    files, hires that use it refer to the first by path and line.  Tables,
    lines set aside and origins of the hires are committed together.
    """
    files = {target: name for name, target in LOAD_ORDER}
    with staged_run():
        judged = {name: _judged(lines, files[name], contract) for name, contract in CONTRACTS.items()}
        tables = {}
        hires = judged[HIRED_EMPLOYEES.name]
        for column, parent in HIRED_EMPLOYEES.foreign_keys.items():
            label = CONTRACTS[parent].insert_columns[0]
            stored = judged[parent].where(F.size("reason") == 0).withColumnRenamed("id", "file_id")
            stored = materialize(assign_dense_ids(stored, ["path", "line_no"], 0), f"new-{parent}")
            tables[parent] = stored.select("id", label)
            first = F.min(F.struct("id", label))     # new ids follow path and line
            meant = stored.where("file_id is not null").groupBy("file_id").agg(first.alias("row")).select("file_id", "row.*")
            hires = lookup(hires, meant, column, "file_id", {"id": f"__{column}", label: label})
        missing = F.array_compact(F.array(*[F.when(F.col(f"__{c}").isNull(), F.lit(f"orphan:{c}"))
                                            for c in HIRED_EMPLOYEES.foreign_keys]))
        hires = materialize(hires.withColumn("reason", F.when(F.size("reason") > 0, F.col("reason")).otherwise(missing)), "new-hires")
        judged[HIRED_EMPLOYEES.name] = hires
        numbered = materialize(assign_dense_ids(hires.where(F.size("reason") == 0).drop("id"), ["path", "line_no"], 0), "numbered-hires")
        tables[HIRED_EMPLOYEES.name] = numbered.select(
            "id", "name", "datetime", *[F.col(f"__{c}").alias(c) for c in HIRED_EMPLOYEES.foreign_keys])
        aside = [df.where(F.size("reason") > 0).select(
            F.lit(name).alias("table_name"), F.col("path").alias("unit"), F.col("line_no").alias("idx"),
            F.col("line").alias("row_data"), "reason") for name, df in judged.items()]
        origins = numbered.select("path", "line_no", "id", "name", "datetime", "department", "job")
        store.commit(tables | {REJECTS: reduce(DataFrame.unionByName, aside), ORIGINS: origins}, run_id)
    return store.read_load(ORIGINS, run_id, ORIGIN_SCHEMA).drop("id")


# Reference SQL (DuckDB): stored hires with the names their files meant.
_FIELDS_SQL = r"""list_transform(regexp_extract_all(',' || regexp_replace(line, '\r$', ''), ',("(?:[^"]|"")*"|[^,]*)', 1),
    lambda x: nullif(CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                          THEN replace(x[2:length(x) - 1], '""', '"') ELSE x END, ''))"""
_NULLS_SQL = "('NA', 'N/A', 'n/a', 'null', 'NULL', 'None', 'nan', '#N/A', '<NA>')"


def _integer_sql(text: str) -> str:
    return (f"CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+([.]0+)?') "
            f"THEN TRY_CAST(regexp_replace({text}, '[.]0+$', '') AS BIGINT) END")


def _dimension_sql(name: str) -> str:
    return f"""(SELECT id, arg_min(label, (path, line_no)) AS label FROM (
      SELECT path, line_no, {_integer_sql("f[1]")} AS id, f[2] AS label FROM fields
      WHERE contains(lower(path), '{name}') AND len(f) <= 2 AND f[2] IS NOT NULL AND f[2] NOT IN {_NULLS_SQL} AND length(f[2]) <= 255)
    WHERE id IS NOT NULL GROUP BY id)"""


MIGRATED_HIRES_SQL = f"""
WITH fields AS (SELECT path, line_no, {_FIELDS_SQL} AS f FROM landing_lines)
SELECT path, line_no, f[2] AS name, f[3] AS datetime, d.label AS department, j.label AS job
FROM fields JOIN {_dimension_sql("departments.csv")} d ON d.id = {_integer_sql("f[4]")}
JOIN {_dimension_sql("jobs.csv")} j ON j.id = {_integer_sql("f[5]")}
WHERE contains(lower(path), 'hired_employees') AND len(f) = 5 AND f[2] NOT IN {_NULLS_SQL} AND f[3] NOT IN {_NULLS_SQL}
  AND length(f[2]) <= 255"""
