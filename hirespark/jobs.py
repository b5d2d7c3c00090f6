"""Named jobs over a folder of input tables.

Each function takes ``(spark, root)`` where ``root`` holds the input tables as
``<table>.parquet``, plus keyword parameters with defaults, and returns a
DataFrame.  Jobs that write (loads, ingest, backup, restore) work in a fresh
folder under the session's shared checkpoint root and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirespark.plans import audits, reports
from hirespark.sources.tables import read_input, stream_path

DEFAULT_YEAR = 2021


def _t(spark: SparkSession, root: str, *names: str):
    return [read_input(spark, root, n) for n in names]


# --- quarterly and above-mean reports -------------------------------------------------

def hires_by_quarter(spark, root, year: int = DEFAULT_YEAR) -> DataFrame:
    """Hires per department and job name per quarter of ``year``; no rows if any hire time is unreadable."""
    h, d, j = _t(spark, root, "hired_employees", "departments", "jobs")
    return reports.hires_by_quarter(h, d, j, year, strict=True)


def hires_by_quarter_lenient(spark, root, year: int = DEFAULT_YEAR) -> DataFrame:
    """The quarterly report, skipping hires whose time cannot be read."""
    h, d, j = _t(spark, root, "hired_employees", "departments", "jobs")
    return reports.hires_by_quarter(h, d, j, year, strict=False)


def hires_by_quarter_by_id(spark, root, year: int = DEFAULT_YEAR) -> DataFrame:
    """The lenient quarterly report grouped by matched department and job ids."""
    h, d, j = _t(spark, root, "hired_employees", "departments", "jobs")
    return reports.hires_by_quarter(h, d, j, year, strict=False, names="ids")


def hires_by_quarter_folded_names(spark, root, year: int = DEFAULT_YEAR) -> DataFrame:
    """The lenient quarterly report with names compared ignoring case and trailing spaces."""
    h, d, j = _t(spark, root, "hired_employees", "departments", "jobs")
    return reports.hires_by_quarter(h, d, j, year, strict=False, names="folded")


def hires_by_quarter_all_years(spark, root) -> DataFrame:
    """The lenient quarterly report for every year at once."""
    h, d, j = _t(spark, root, "hired_employees", "departments", "jobs")
    return reports.hires_by_quarter_all_years(h, d, j)


def departments_above_mean(spark, root, year: int = DEFAULT_YEAR) -> DataFrame:
    """Departments whose all-years hires exceed the year's mean hires per department."""
    h, d = _t(spark, root, "hired_employees", "departments")
    return reports.departments_above_mean(h, d, year, scope="all_years")


def departments_above_mean_in_year(spark, root, year: int = DEFAULT_YEAR) -> DataFrame:
    """Departments whose hires in the year exceed that year's mean."""
    h, d = _t(spark, root, "hired_employees", "departments")
    return reports.departments_above_mean(h, d, year, scope="year")


def departments_above_mean_every_year(spark, root) -> DataFrame:
    h, d = _t(spark, root, "hired_employees", "departments")
    return reports.departments_above_mean_every_year(h, d)


def yearly_department_counts(spark, root) -> DataFrame:
    h, d = _t(spark, root, "hired_employees", "departments")
    return reports.yearly_department_counts(h, d)


def department_total_hires(spark, root) -> DataFrame:
    h, d = _t(spark, root, "hired_employees", "departments")
    return reports.department_totals(h, d)


def year_mean_hires(spark, root, year: int = DEFAULT_YEAR) -> DataFrame:
    h, d = _t(spark, root, "hired_employees", "departments")
    return reports.year_mean_hires(h, d, year)


def hires_by_year_and_job(spark, root) -> DataFrame:
    h, j = _t(spark, root, "hired_employees", "jobs")
    return reports.hires_by_year_and_job(h, j)


def department_hiring_trend(spark, root) -> DataFrame:
    h, d = _t(spark, root, "hired_employees", "departments")
    return reports.department_hiring_trend(h, d)


def department_name_collisions(spark, root) -> DataFrame:
    d, j = _t(spark, root, "departments", "jobs")
    return reports.department_name_collisions(d, j)


# --- audits ------------------------------------------------------------------------------

def column_constraint_violations(spark, root) -> DataFrame:
    h, d, j = _t(spark, root, "hired_employees", "departments", "jobs")
    return audits.column_constraint_violations(h, d, j)


def foreign_key_orphans(spark, root) -> DataFrame:
    h, d, j = _t(spark, root, "hired_employees", "departments", "jobs")
    return audits.foreign_key_orphans(h, d, j)


def referential_integrity_report(spark, root) -> DataFrame:
    h, d, j = _t(spark, root, "hired_employees", "departments", "jobs")
    return audits.referential_integrity_report(h, d, j)


def datetime_parse_audit(spark, root) -> DataFrame:
    (h,) = _t(spark, root, "hired_employees")
    return audits.datetime_parse_audit(h)


def iso_datetime_check(spark, root) -> DataFrame:
    (h,) = _t(spark, root, "hired_employees")
    return audits.iso_datetime_check(h)


def repeated_hire_rows(spark, root) -> DataFrame:
    (h,) = _t(spark, root, "hired_employees")
    return audits.repeated_hire_rows(h)


def hire_id_gaps(spark, root) -> DataFrame:
    (h,) = _t(spark, root, "hired_employees")
    return audits.hire_id_gaps(h)


def hires_quality_scorecard(spark, root) -> DataFrame:
    h, d, j = _t(spark, root, "hired_employees", "departments", "jobs")
    return audits.hires_quality_scorecard(h, d, j)


# --- JSON insert batches -------------------------------------------------------------------

def _ingest_store(spark, root: str, purpose: str):
    from hirespark.session import scratch_folder
    from hirespark.sources.tables import TableStore
    # The inputs are the tables' starting content; loads are written beside them.
    return TableStore(spark, scratch_folder(spark, purpose), base=root)


def batch_envelope_check(spark, root) -> DataFrame:
    """First reason each insert batch is refused as a whole, or null."""
    from hirespark.plans import batch_ingest
    return batch_ingest.envelope_check(read_input(spark, root, "insert_batches"))


def batch_rows_unpack(spark, root) -> DataFrame:
    """One row per entry of each passing batch, with its position and JSON type."""
    from hirespark.plans import batch_ingest
    return batch_ingest.batch_rows(read_input(spark, root, "insert_batches"))


def json_row_validation(spark, root) -> DataFrame:
    """Every reason each insert row of a passing batch is rejected."""
    from hirespark.plans import batch_ingest
    return batch_ingest.json_row_validation(read_input(spark, root, "insert_batches"))


def reject_reason_counts(spark, root) -> DataFrame:
    from hirespark.plans import batch_ingest
    return batch_ingest.reject_reason_counts(read_input(spark, root, "insert_batches"))


def retried_batches(spark, root) -> DataFrame:
    from hirespark.plans import batch_ingest
    return batch_ingest.retried_batches(read_input(spark, root, "insert_batches"))


def late_batch_rows(spark, root) -> DataFrame:
    from hirespark.plans import batch_ingest
    return batch_ingest.late_batch_rows(read_input(spark, root, "insert_batches"))


def _plan(spark, root, parents_first: bool = True, with_ids: bool = True):
    from hirespark.plans import batch_ingest
    b, d, j, h = _t(spark, root, "insert_batches", "departments", "jobs", "hired_employees")
    return batch_ingest.plan_ingest(b, d, j, h, parents_first=parents_first, with_ids=with_ids)


def batch_unit_gating(spark, root) -> DataFrame:
    """Batches voided whole by a constraint break, with the first break."""
    return _plan(spark, root, with_ids=False).gating


def accepted_rows_projection(spark, root) -> DataFrame:
    """Typed hire rows a batch ingest would append, with their new ids."""
    return _plan(spark, root).new_rows["hired_employees"]


def json_batch_ingest(spark, root, run_id: str = "batch-ingest") -> DataFrame:
    """Validate and load every insert batch; one outcome row per batch."""
    from hirespark.plans import batch_ingest
    store = _ingest_store(spark, root, "json-batch-ingest")
    return batch_ingest.run_ingest(read_input(spark, root, "insert_batches"), store, run_id)


def batch_load_summary(spark, root) -> DataFrame:
    """Per target table: batches by outcome and rows inserted and rejected."""
    from hirespark.plans import batch_ingest
    return batch_ingest.batch_load_summary(_plan(spark, root, with_ids=False).outcomes)


def reject_quarantine(spark, root) -> DataFrame:
    """Write every rejected insert row to the rejects sink and read it back."""
    from hirespark.plans import batch_ingest
    from hirespark.session import scratch_folder
    from hirespark.sources.rejects import read_rejects, write_rejects
    folder = scratch_folder(spark, "rejects")
    validated = batch_ingest.validated_entries(read_input(spark, root, "insert_batches"))
    write_rejects(batch_ingest.rejected_rows(validated), folder)
    return read_rejects(spark, folder).select("table_name", "unit", "idx", "row_data", "reason")


# --- CSV landing files ------------------------------------------------------------------

def landing_file_selection(spark, root, name: str = "jobs.csv") -> DataFrame:
    """Landing files a load for ``name`` would pick, with their line counts."""
    from hirespark.plans import csv_load
    return csv_load.landing_file_selection(read_input(spark, root, "landing_lines"), name)


def csv_line_parse(spark, root, name: str = "hired_employees") -> DataFrame:
    """Hire lines split into typed fields, with null tokens as nulls and malformed lines flagged."""
    from hirespark.plans import csv_load
    return csv_load.csv_line_parse(read_input(spark, root, "landing_lines"), name)


def csv_incomplete_rows(spark, root, name: str = "hired_employees") -> DataFrame:
    """Parsed hire lines lacking an insert column, which a load quarantines."""
    from hirespark.plans import csv_load
    return csv_load.csv_incomplete_rows(read_input(spark, root, "landing_lines"), name)


def landing_file_outcomes(spark, root) -> DataFrame:
    """Per hires landing file, the first reason it would be voided (null when it loads)."""
    from hirespark.plans import csv_load
    l, d, j = _t(spark, root, "landing_lines", "departments", "jobs")
    return csv_load.landing_file_outcomes(l, d, j)


def id_assignment(spark, root, name: str = "hired_employees") -> DataFrame:
    """Dense new ids for landing lines in (path, line_no) order after the hires' maximum."""
    from hirespark.plans import csv_load
    l, h = _t(spark, root, "landing_lines", "hired_employees")
    return csv_load.id_assignment(l, h, name)


def historical_csv_load(spark, root, name: str = "hired_employees", target: str = "hired_employees") -> DataFrame:
    """Load matching landing files into ``target``; one report row per file."""
    from hirespark.plans import csv_load
    store = _ingest_store(spark, root, "historical-csv-load")
    return csv_load.run_csv_load(read_input(spark, root, "landing_lines"), store, name, target, "csv-load")


def historical_load_run(spark, root) -> DataFrame:
    """Load departments, jobs and hires landing files parent-first; totals per table."""
    from hirespark.plans import csv_load
    store = _ingest_store(spark, root, "historical-load-run")
    return csv_load.run_historical_load(read_input(spark, root, "landing_lines"), store, "historical")


# --- snapshots, backup and restore ------------------------------------------------------

SNAPSHOT_HIRES = "migration_tables/hired_employees/hired_employees_2024_06_30_02_00_00.avro"
SNAPSHOT_HIRES_REPEATS = "migration_tables/hired_employees/hired_employees_2024_07_31_02_00_00.avro"
SNAPSHOT_HIRES_RESHAPED = "migration_tables/hired_employees/hired_employees_2024_09_30_02_00_00.avro"


def snapshot_alignment(spark, root, snapshot: str = SNAPSHOT_HIRES_RESHAPED) -> DataFrame:
    """A hires snapshot's records aligned to the table's columns by name."""
    from hirespark.plans import backup
    return backup.snapshot_alignment(read_input(spark, root, "snapshot_records"), snapshot)


def primary_key_violations(spark, root, snapshot: str = SNAPSHOT_HIRES_REPEATS) -> DataFrame:
    """Repeated or null ids in one snapshot, the check that guards a restore."""
    from hirespark.plans import backup
    return backup.primary_key_violations(read_input(spark, root, "snapshot_records"), snapshot)


def snapshot_inventory(spark, root) -> DataFrame:
    from hirespark.plans import backup
    return backup.snapshot_inventory(read_input(spark, root, "snapshot_records"))


def snapshot_validation(spark, root) -> DataFrame:
    """Every snapshot judged for restore without writing anything."""
    from hirespark.plans import backup
    r, d, j, h = _t(spark, root, "snapshot_records", "departments", "jobs", "hired_employees")
    return backup.snapshot_validation(r, d, j, h)


def table_restore(spark, root, snapshot: str = SNAPSHOT_HIRES, table_name: str = "hired_employees") -> DataFrame:
    """Replace one table with a validated snapshot, or leave it unchanged."""
    from hirespark.plans import backup
    store = _ingest_store(spark, root, "table-restore")
    return backup.table_restore(read_input(spark, root, "snapshot_records"), snapshot, table_name, store)


def restore_latest_valid_snapshot(spark, root) -> DataFrame:
    """Restore hires from the newest snapshot that passes validation."""
    from hirespark.plans import backup
    store = _ingest_store(spark, root, "restore-latest")
    return backup.restore_latest_valid_snapshot(read_input(spark, root, "snapshot_records"), store)


def restore_preview(spark, root, snapshot: str = SNAPSHOT_HIRES) -> DataFrame:
    """Hires that restoring a snapshot would add, remove or change; writes nothing."""
    from hirespark.plans import backup
    r, h = _t(spark, root, "snapshot_records", "hired_employees")
    return backup.restore_preview(r, h, snapshot)


def database_restore(spark, root, at: str = "2024-07-31T02:00:00") -> DataFrame:
    """Restore all three tables to their newest snapshots of a time, or change none; one verdict per table."""
    from datetime import datetime
    from hirespark.plans import backup
    store = _ingest_store(spark, root, "database-restore")
    return backup.database_restore(read_input(spark, root, "snapshot_records"), store, datetime.fromisoformat(at))


def rerun_cleanup(spark, root) -> DataFrame:
    """Merge repeated departments and jobs and drop hires that were loaded twice; returns the remaining hires."""
    from hirespark.plans import cleanup
    return cleanup.clean_reruns(_ingest_store(spark, root, "rerun-cleanup"))


def table_backup(spark, root, at: str = "2024-12-31T02:00:00") -> DataFrame:
    """Back every table up to timestamped Avro folders; one status row per table."""
    from datetime import datetime
    from hirespark.plans import backup
    from hirespark.session import scratch_folder
    store = _ingest_store(spark, root, "table-backup")
    return backup.backup_tables(store, scratch_folder(spark, "backups"), datetime.fromisoformat(at))


def backup_restore_roundtrip(spark, root) -> DataFrame:
    """Back hires up, restore from that snapshot and list rows that differ (none expected)."""
    from hirespark.plans import backup
    from hirespark.session import scratch_folder
    store = _ingest_store(spark, root, "roundtrip")
    before_path = f"{store.root}/roundtrip/before"
    store.read("hired_employees").write.mode("overwrite").parquet(before_path)
    status = backup.backup_tables(store, scratch_folder(spark, "backups"), names=["hired_employees"]).collect()[0]
    if status["written"]:
        backup.restore_avro(spark, status["path"], "hired_employees", store)
    before = spark.read.parquet(before_path)
    after = store.read("hired_employees")
    cols = ["id", "name", "datetime", "department_id", "job_id"]
    lost = before.select(*cols).exceptAll(after.select(*cols)).select(F.lit("lost").alias("side"), *cols)
    gained = after.select(*cols).exceptAll(before.select(*cols)).select(F.lit("gained").alias("side"), *cols)
    return lost.unionByName(gained)


def nightly_run(spark, root, year: int = DEFAULT_YEAR, at: str = "2024-12-31T02:00:00") -> DataFrame:
    """Load landing files, ingest insert batches, back all tables up and report the year's quarters from the backup."""
    from datetime import datetime
    from hirespark.contracts import CONTRACTS
    from hirespark.plans import backup, batch_ingest, csv_load
    from hirespark.session import scratch_folder
    store = _ingest_store(spark, root, "nightly-run")
    lines, batches = _t(spark, root, "landing_lines", "insert_batches")
    csv_load.load_tables(lambda name: lines, store, "nightly-files")
    batch_ingest.run_ingest(batches, store, "nightly-batches")
    saved = {r.table_name: r for r in
             backup.backup_tables(store, scratch_folder(spark, "backups"), datetime.fromisoformat(at)).collect()}
    failed = [name for name, r in saved.items() if r.rows and not r.written]
    if failed:
        raise RuntimeError(f"no backup of {', '.join(failed)}")
    tables = {name: backup.read_backup(spark, saved[name].path, contract) for name, contract in CONTRACTS.items()}
    return reports.hires_by_quarter(tables["hired_employees"], tables["departments"], tables["jobs"], year, strict=False)


def backup_history(spark, root) -> DataFrame:
    """Which values every department, job and hire had, from when until when, by all backups."""
    from hirespark.plans import history
    return history.backup_history(read_input(spark, root, "snapshot_records"))


def fresh_migration(spark, root) -> DataFrame:
    """Migrate the landing files into new, empty tables; one row per stored hire with the names it refers to."""
    from hirespark.plans import migration
    from hirespark.session import scratch_folder
    from hirespark.sources.tables import TableStore
    store = TableStore(spark, scratch_folder(spark, "fresh-migration"))
    return migration.migrate_landing_files(read_input(spark, root, "landing_lines"), store, "migration")


def name_retention(spark, root, before: str = "2018-01-01") -> DataFrame:
    """Remove the names of people hired before a date from tables, files, batches and backups; one report row per place."""
    from datetime import date
    from hirespark.plans import retention
    places = ("hired_employees", "landing_lines", "insert_batches", "snapshot_records")
    return retention.remove_names(_ingest_store(spark, root, "name-retention"), dict(zip(places, _t(spark, root, *places))),
                                  date.fromisoformat(before))


def reject_repair(spark, root) -> DataFrame:
    """Mend rejected insert rows whose only fault is their form and load them; one row per rejected entry."""
    from hirespark.plans import repair
    return repair.repair_rejects(read_input(spark, root, "insert_batches"), _ingest_store(spark, root, "reject-repair"), "repair")


# --- streaming ----------------------------------------------------------------------------

def _batch_stream_run(spark, root, purpose: str, year: int = DEFAULT_YEAR):
    from hirespark.streaming.batch_stream import BatchStreamIngest, batch_stream
    store = _ingest_store(spark, root, purpose)
    ingest = BatchStreamIngest(store, f"{store.root}/stream-checkpoint", year=year)
    ingest.run(batch_stream(spark, stream_path(root, "insert_batches")))
    return ingest


def json_batch_stream_ingest(spark, root) -> DataFrame:
    """Ingest insert batches as a stream, each applied exactly once; one outcome row per batch."""
    return _batch_stream_run(spark, root, "json-batch-stream").outcomes()


def streaming_hires_by_quarter(spark, root, year: int = DEFAULT_YEAR) -> DataFrame:
    """The lenient quarterly report kept current while hire batches stream in."""
    ingest = _batch_stream_run(spark, root, "stream-quarters", year)
    return ingest.quarter_report(read_input(spark, root, "hired_employees"))


def streaming_department_totals(spark, root) -> DataFrame:
    """Per-department all-years totals kept current while hire batches stream in."""
    ingest = _batch_stream_run(spark, root, "stream-departments")
    return ingest.department_totals(read_input(spark, root, "hired_employees"))


def _monitor(spark, root, purpose: str, build) -> DataFrame:
    from hirespark.session import scratch_folder
    from hirespark.streaming.batch_stream import batch_stream
    from hirespark.streaming.monitors import latest_result, run_to_table
    folder = scratch_folder(spark, purpose)
    run_to_table(build(batch_stream(spark, stream_path(root, "insert_batches"))), f"{folder}/result",
                 f"{folder}/checkpoint")
    return latest_result(spark, f"{folder}/result")


def streaming_intake_by_hour(spark, root) -> DataFrame:
    """Batches and rows received per hour and table over the batch stream."""
    from hirespark.streaming.monitors import intake_by_hour
    return _monitor(spark, root, "stream-intake", intake_by_hour)


def streaming_reject_reason_counts(spark, root) -> DataFrame:
    """Rejected insert rows per day of receipt, table and reason code over the batch stream."""
    from hirespark.streaming.monitors import reject_codes_by_day
    return _monitor(spark, root, "stream-rejects", reject_codes_by_day)


def landing_stream_load(spark, root) -> DataFrame:
    """Load hires landing files as they arrive, each once; one report row per file."""
    from hirespark.streaming.landing_stream import LandingStreamLoad, landing_line_stream
    store = _ingest_store(spark, root, "landing-stream")
    loader = LandingStreamLoad(store, f"{store.root}/stream-checkpoint")
    loader.run(landing_line_stream(spark, stream_path(root, "landing_lines")))
    return loader.reports()


# --- estimates, sampling, replay and export ---------------------------------------------

def approx_distinct_names_by_department(spark, root) -> DataFrame:
    """Estimated distinct hire names per stored department id (within 5%)."""
    from hirespark.plans import estimates
    return estimates.approx_distinct_names(read_input(spark, root, "hired_employees"))


def approx_hire_date_quantiles(spark, root) -> DataFrame:
    """Estimated quartiles of valid hire times per stored department id (rank error under 1%)."""
    from hirespark.plans import estimates
    return estimates.approx_hire_time_quartiles(read_input(spark, root, "hired_employees"))


def approx_hires_by_department_job(spark, root) -> DataFrame:
    """Heaviest department and job pairs with count-min estimates."""
    from hirespark.plans import estimates
    return estimates.approx_hires_by_pair(read_input(spark, root, "hired_employees"))


def sampled_reject_rate(spark, root, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Rejected share of insert rows per table from a seeded batch sample, with a 95% interval."""
    from hirespark.plans import estimates
    return estimates.sampled_reject_rate(read_input(spark, root, "insert_batches"), fraction, seed)


def voided_batch_replay(spark, root) -> DataFrame:
    """Ingest batches, load dimension landing files, then replay voided hire batches until none loads."""
    from hirespark.plans import batch_ingest, csv_load
    store = _ingest_store(spark, root, "voided-replay")
    batches = read_input(spark, root, "insert_batches")
    first = batch_ingest.run_ingest(batches, store, "replay-initial")
    lines = read_input(spark, root, "landing_lines")
    for name, target in csv_load.LOAD_ORDER[:2]:
        csv_load.run_csv_load(lines, store, name, target, f"replay-parents-{target}")
    return batch_ingest.replay_voided(batches, store, first, "replay")


def export_normalization(spark, root) -> DataFrame:
    """insert_batches prepared for backup: lower-case names, timestamps as epoch milliseconds."""
    from hirespark.functions.export import normalize_for_export
    return normalize_for_export(read_input(spark, root, "insert_batches"))
