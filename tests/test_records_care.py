"""Backup history, migration into new tables, removal of old names, and repair of rejected rows."""

from __future__ import annotations

import datetime as dt
import json

from hirespark.functions.json_text import with_text_at
from hirespark.plans import history, migration, retention
from hirespark.sources.tables import TableStore

PLACES = {"landing_lines": "path STRING, line_no BIGINT, line STRING",
          "insert_batches": "batch_id BIGINT, received_at TIMESTAMP_NTZ, payload STRING",
          "snapshot_records": "snapshot STRING, file STRING, table_name STRING, record STRING"}


def test_a_row_that_returns_has_two_spans(spark):
    def record(day, **values):
        return (f"migration_tables/jobs/jobs_2024_01_0{day}_00_00_00.avro", "f", "jobs", json.dumps(values))

    rows = [record(1, id=1, job="a"), record(1, id=1, job="a"), record(2, id=2, job="b", extra=1), record(3, id=1, job="a"), record(3, id=None)]
    got = history.backup_history(spark.createDataFrame(rows, PLACES["snapshot_records"])).collect()
    days = {(r.id, r.job, r.valid_from.day, r.valid_to and r.valid_to.day) for r in got}
    assert len(got) == 4 and days == {(1, "a", 1, 2), (2, "b", 2, 3), (1, "a", 3, None), (None, None, 3, None)}


def test_renumbering_the_source_changes_no_migrated_hire(spark, workdir):
    def lines(shift):
        files = {"x/Departments.csv": [f"{1 + shift},Sales", f"{2 + shift}.0,Legal", f"{1 + shift},Later", "NA,No id", "3", "4,a,b"],
                 "x/jobs.csv": [f"{7 + shift},Clerk"],
                 "x/hired_employees_1.csv": [f"9,Ada,2021-01-01,{1 + shift},{7 + shift}", f'9,"B, ""C""",no date,{2 + shift}.0,{7 + shift}',
                                             f"9,Di,2021,{5 + shift},{7 + shift}", f"9,NA,2021,{1 + shift},{7 + shift}",
                                             f"9,Ed,2021,x,{7 + shift}", "9," + "e" * 256 + f",2021,{1 + shift},{7 + shift}"]}
        return spark.createDataFrame([(p, i + 1, l) for p, ls in files.items() for i, l in enumerate(ls)], PLACES["landing_lines"])

    results = []
    for shift in (0, 100):
        store = TableStore(spark, f"{workdir}/{shift}")
        results.append(sorted(tuple(r) for r in migration.migrate_landing_files(lines(shift), store, "new").collect()))
        names = {r.id: r.department for r in store.read("departments").collect()}
        assert sorted(names.values()) == ["Later", "Legal", "No id", "Sales"]
        assert {r.name: names[r.department_id] for r in store.read("hired_employees").collect()} == {"Ada": "Sales", 'B, "C"': "Legal"}
        aside = {(r.table_name, r.idx): r.reason for r in store.read("rejects").collect()}
        assert aside == {("departments", 5): ["null_value:department"], ("departments", 6): ["malformed_csv"],
                         ("hired_employees", 3): ["orphan:department_id"], ("hired_employees", 4): ["null_value:name"],
                         ("hired_employees", 5): ["orphan:department_id"], ("hired_employees", 6): ["too_long:name"]}
    assert results[0] == results[1] == [("x/hired_employees_1.csv", 1, "Ada", "2021-01-01", "Sales", "Clerk"),
                                        ("x/hired_employees_1.csv", 2, 'B, "C"', "no date", "Legal", "Clerk")]


def test_only_the_named_text_of_a_document_changes():
    text = '{ "rows": [{"name": "A\\"}{,", "n": {"name": "x"}}, 1.50, ["name"], {"b":1e400, "name" :"\\u00e9"}], "name": "A"}'
    assert with_text_at(text, {("rows", 0, "name"), ("rows", 3, "name")}, "gone") == \
        text.replace('"A\\"}{,"', '"gone"').replace('"\\u00e9"', '"gone"')
    assert with_text_at('"name"', {("name",)}, "x") == '"name"'


def test_names_go_from_all_places_and_a_second_run_finds_none(spark, workdir):
    hires = spark.createDataFrame([(1, "Ada", "2017-12-31T23:59:59-05:00", 1, 1), (2, "Ben", "2018-01-01", 1, 1), (3, "Cy", "2017", 1, 1),
                                   (4, None, "2017-01-01", 1, 1), (5, "removed", "2017-01-01", 1, 1)],
                                  "id bigint, name string, datetime string, department_id bigint, job_id bigint")
    lines = ['1,"Ada, ""A""",2017-01-01,1,1', '"1,2",Ben"x,2017-01-01,1,1,more\r', "1,NA,2017-01-01,1,1", "1,Di,2019-01-01,1,1", "1,Ed"]
    old, new = {"name": "Ada", "datetime": "2017-05-05"}, {"name": "Ben", "datetime": "2019-05-05"}
    bodies = [{"table_name": "hired_employees", "rows": [old, new, old, 3, {"name": 1, "datetime": "2017-05-05"}]},
              {"table_name": "jobs", "rows": [old]}, {"table_name": "hired_employees", "rows": old}]
    payloads = [json.dumps(b) for b in bodies] + [json.dumps(bodies[0]), '{"a":1,"a":2}', "{"]
    records = [("s", "f", t, json.dumps(r)) for t, r in (("hired_employees", old), ("hired_employees", new), ("departments", old))]
    tables = {"hired_employees": hires,
              "landing_lines": spark.createDataFrame([("a/HIRED_EMPLOYEES.csv", i, l) for i, l in enumerate(lines)]
                                                     + [("a/jobs.csv", 1, lines[0])], PLACES["landing_lines"]),
              "insert_batches": spark.createDataFrame([(i, dt.datetime(2024, 1, 1), p) for i, p in enumerate(payloads)],
                                                      PLACES["insert_batches"]),
              "snapshot_records": spark.createDataFrame(records, PLACES["snapshot_records"])}
    store = TableStore(spark, workdir)
    report = retention.remove_names(store, tables, dt.date(2018, 1, 1))
    assert {tuple(r) for r in report.collect()} == {("hired_employees", 1, 1, 0), ("landing_lines", 2, 2, 0),
                                                    ("insert_batches", 4, 2, 2), ("snapshot_records", 1, 1, 0)}
    after = {name: store.read(name, schema=PLACES.get(name)) for name in tables}
    assert [r.name for r in after["hired_employees"].orderBy("id").collect()] == ["removed", "Ben", "Cy", None, "removed"]
    assert [r.line for r in after["landing_lines"].orderBy("path", "line_no").collect()] == [
        "1,removed,2017-01-01,1,1", '"1,2",removed,2017-01-01,1,1,more\r', *lines[2:], lines[0]]
    assert [r.payload for r in after["insert_batches"].orderBy("batch_id").collect()] == [
        p.replace("Ada", "removed") if i in (0, 3) else p for i, p in enumerate(payloads)]
    again = retention.remove_names(TableStore(spark, f"{workdir}/again"), after, dt.date(2018, 1, 1))
    assert {r.hires for r in again.collect()} == {0} == {r.records for r in again.collect()}
