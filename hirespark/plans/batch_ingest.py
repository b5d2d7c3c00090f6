"""Validated ingest of JSON insert batches.

A batch is judged at two levels.  Its envelope either passes or refuses the
whole batch.  Each row of a passing batch is then checked by the row rules;
rejected rows go to the rejects sink with their reason codes.  Accepted rows
are checked against the table constraints (text length, 32-bit range, parent
rows); one break voids the whole batch, and the other batches still load.
Parents load first: rows of loaded ``departments`` and ``jobs`` batches get
their new ids before hire rows are checked against them.  New ids are dense,
in (received_at, batch_id, idx) order, after each table's current maximum.

The payloads are parsed once: the judged and typed entries are written, and
everything after that reads them with narrow projections, group-bys on batch
id and joins with size-checked broadcasts.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirespark.contracts import CONTRACTS, HIRED_EMPLOYEES
from hirespark.functions.datetimes import with_hire_time
from hirespark.functions.json_types import json_type
from hirespark.operators.constraints import out_of_int32
from hirespark.operators.filters import keep_where
from hirespark.operators.ids import assign_ids_by_unit, running_total
from hirespark.operators.joins import bounded_broadcast, key_present
from hirespark.operators.validation import add_reasons, field, reason_code
from hirespark.session import materialize, staged_run
from hirespark.sources.batches import parse_batches, parse_envelopes, spread, unpack_entries
from hirespark.sources.rejects import REJECTS

# Accepted-row columns, in the order used to name the first constraint break.
ROW_COLUMNS = ("name", "datetime", "department_id", "job_id", "job", "department")
_KINDS = {"name": "string", "datetime": "string", "department_id": "integer", "job_id": "integer",
          "job": "string", "department": "string"}
_PARENT = {"department_id": "departments", "job_id": "jobs"}
_MAX_LEN = {"name": 255, "job": 255, "department": 255}


def envelope_check(batches: DataFrame) -> DataFrame:
    env = parse_envelopes(spread(batches, "batch_id"))
    return env.select("batch_id", "table_name", "n_rows", "reason")


def validated_entries(batches: DataFrame) -> DataFrame:
    """Entries of passing batches with ``reasons`` (empty array when the row is accepted)."""
    return add_reasons(unpack_entries(parse_envelopes(spread(batches, "batch_id"))))


def batch_rows(batches: DataFrame) -> DataFrame:
    entries = unpack_entries(parse_envelopes(spread(batches, "batch_id")))
    return entries.select("batch_id", "table_name", "idx", "entry_type")


def json_row_validation(batches: DataFrame) -> DataFrame:
    v = validated_entries(batches)
    return keep_where(v, F.size("reasons") > 0).select("batch_id", "idx", "table_name", "reasons")


def rejected_rows(validated: DataFrame) -> DataFrame:
    """Rejects in the sink's shape: table_name, unit, idx, row_data, reason."""
    return keep_where(validated, F.size("reasons") > 0).select(
        "table_name", F.col("batch_id").cast("string").alias("unit"), F.col("idx").cast("bigint").alias("idx"),
        F.col("raw").alias("row_data"), F.col("reasons").alias("reason"))


def reject_reason_counts(batches: DataFrame) -> DataFrame:
    rej = json_row_validation(batches)
    codes = rej.select("table_name", F.explode(F.array_distinct(F.transform("reasons", reason_code))).alias("code"))
    return codes.groupBy("table_name", "code").agg(F.count(F.lit(1)).alias("rows"))


def retried_batches(batches: DataFrame) -> DataFrame:
    """Batches with identical payload text.

    Grouping is on a SHA-256 digest plus the length of the text, so the
    shuffle moves 40 bytes per batch rather than whole payloads.
    """
    keyed = batches.select(F.sha2("payload", 256).alias("digest"), F.length("payload").alias("len"),
                           "batch_id", "received_at")
    grouped = keyed.groupBy("digest", "len").agg(
        F.count(F.lit(1)).alias("copies"),
        F.array_sort(F.collect_list(F.struct("received_at", "batch_id"))).alias("arrivals"))
    return grouped.where(F.col("copies") >= 2).select(
        F.col("arrivals")[0]["batch_id"].alias("first_batch"),
        F.transform("arrivals", lambda s: s["batch_id"]).alias("batch_ids"), "copies")


def late_batch_rows(batches: DataFrame) -> DataFrame:
    """Per hire month: rows received in hire batches and their delay in days."""
    entries = keep_where(unpack_entries(parse_envelopes(spread(batches, "batch_id"))),
                         F.col("table_name") == "hired_employees")
    dt = field(F.col("entry"), "datetime")
    text = F.when(json_type(dt) == "STRING", F.try_variant_get(dt, "$", "string"))
    rows = with_hire_time(keep_where(entries, F.col("entry_type") == "object").select("received_at", text.alias("__text")),
                          "__text", "__t")
    rows = keep_where(rows.select("received_at", F.to_date("__t").alias("hire_date")), F.col("hire_date").isNotNull())
    delay = F.datediff(F.to_date("received_at"), F.col("hire_date"))
    return rows.groupBy(F.trunc("hire_date", "month").alias("hire_month")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(delay > 30).alias("late_rows"),
        F.max(delay).cast("int").alias("max_delay"))


def staged_entries(batches: DataFrame) -> DataFrame:
    """All entries of all batches, judged and typed in one pass over the payloads and written once.

    Columns: batch_id, received_at, table_name, ``refused`` (the envelope's
    reason; such a batch has one row without ``idx``), idx, ``reasons``, the
    text ``raw`` of rejected entries, and the values of accepted ones, with
    integers kept exact as decimal(38,0).
    """
    entries = unpack_entries(parse_batches(spread(batches, "batch_id")), outer=True)
    judged = add_reasons(entries, values=True)
    return materialize(judged.select(
        "batch_id", "received_at", "table_name", F.col("reason").alias("refused"), "idx", "reasons",
        F.when(F.size("reasons") > 0, F.col("raw")).alias("raw"), *ROW_COLUMNS), "batch-entries")


def _accepted() -> Column:
    return F.col("idx").isNotNull() & (F.size("reasons") == 0)


def _own_break(column: str) -> Column:
    """The constraint that a value breaks by itself, or null."""
    value = F.col(column)
    if column in _MAX_LEN:
        return F.when(F.length(value) > _MAX_LEN[column], F.lit(f"too_long:{column}"))
    if _KINDS[column] == "integer":
        return F.when(out_of_int32(value), F.lit(f"out_of_range:{column}"))
    return F.lit(None).cast("string")


def _new_parents(entries: DataFrame) -> DataFrame:
    """Rows that each loadable batch adds to a parent table; only its own values can void such a batch."""
    own = F.coalesce(*[_own_break(c) for c in ROW_COLUMNS])
    return entries.where(F.col("table_name").isin(*_PARENT.values()) & _accepted()) \
        .groupBy("batch_id", "table_name").agg(F.count(F.lit(1)).alias("n"), F.count(own).alias("breaks")) \
        .where("breaks = 0").select("batch_id", *[
            F.when(F.col("table_name") == p, F.col("n")).otherwise(0).alias(p) for p in _PARENT.values()])


def batch_verdicts(entries: DataFrame, tables: dict[str, DataFrame], parents_first: bool = True) -> DataFrame:
    """One row per batch of ``entries``: counts of accepted and rejected entries, and the first constraint break.

    With ``parents_first`` every loaded parent batch counts before any hire
    batch; otherwise a hire batch sees only parent batches received before it
    (ties broken by batch id), as when batches are applied in arrival order.
    """
    parents = _new_parents(entries)
    names = list(_PARENT.values())
    if parents_first:
        judged = entries.withColumns({f"{p}_before": parents.agg(F.sum(p)).scalar() for p in names})
    else:
        arrivals = entries.select("batch_id", "received_at").distinct().join(parents, "batch_id", "left").fillna(0, names)
        before = running_total(arrivals, ["received_at", "batch_id"], names)
        judged = entries.join(bounded_broadcast(before.select("batch_id", *[f"{p}_before" for p in names])), "batch_id", "left")
    causes = []
    for c in ROW_COLUMNS:
        causes.append(_own_break(c))
        if c in _PARENT:
            parent = _PARENT[c]
            judged = key_present(judged, tables[parent].select(F.col("id").cast("decimal(38,0)")), c, f"__has_{c}")
            last = F.coalesce(tables[parent].agg(F.max("id")).scalar(), F.lit(0))
            is_new = (F.col(c) > last) & (F.col(c) <= last + F.coalesce(F.col(f"{parent}_before"), F.lit(0)))
            causes.append(F.when(F.col(c).isNotNull() & ~(F.col(f"__has_{c}") | is_new), F.lit(f"orphan:{c}")))
    cause = F.coalesce(*causes)
    return judged.groupBy("batch_id", "received_at", "table_name", "refused").agg(
        F.count_if(_accepted()).alias("accepted"),
        F.count_if(F.size("reasons") > 0).alias("rejected"),
        F.min(F.when(cause.isNotNull(), F.struct("idx", cause.alias("cause")))).alias("first"))


@dataclass
class IngestPlan:
    outcomes: DataFrame  # batch_id, table_name, status, inserted, rejected
    rejects: DataFrame  # table_name, unit, idx, row_data, reason
    gating: DataFrame  # voided batches: batch_id, first_idx, cause, voided_rows
    new_rows: dict  # table -> rows to append (contract columns, with new ids)


def plan_ingest(batches: DataFrame, departments: DataFrame, jobs: DataFrame, hires: DataFrame,
                parents_first: bool = True, with_ids: bool = True) -> IngestPlan:
    """Plan the ingest of ``batches`` against the current tables.

    Two things are written on the way: the judged entries, from which rejects
    and new rows are read, and one verdict per batch, which decides what loads.
    ``parents_first`` is explained at ``batch_verdicts``.  Without ``with_ids``
    the new rows are not numbered (``new_rows`` is empty), for callers that
    need only outcomes or gating.
    """
    tables = {"departments": departments, "jobs": jobs, "hired_employees": hires}
    entries = staged_entries(batches)
    verdicts = materialize(batch_verdicts(entries, tables, parents_first), "batch-verdicts")
    status = F.when(F.col("refused").isNotNull(), "refused").when(F.col("first").isNotNull(), "voided").otherwise("loaded")
    outcomes = verdicts.select("batch_id", "table_name", status.alias("status"),
                               F.when(status == "loaded", F.col("accepted")).otherwise(0).alias("inserted"), "rejected")
    gating = verdicts.where("first is not null").select(
        "batch_id", "first.idx", "first.cause", F.col("accepted").alias("voided_rows")).withColumnRenamed("idx", "first_idx")
    plan = IngestPlan(outcomes=outcomes, rejects=rejected_rows(entries), gating=gating, new_rows={})
    if with_ids:
        loading = verdicts.where((status == "loaded") & (F.col("accepted") > 0))
        units = materialize(_first_ids(loading, tables), "batch-ids")
        for name, contract in CONTRACTS.items():
            rows = entries.where((F.col("table_name") == name) & _accepted())
            plan.new_rows[name] = assign_ids_by_unit(rows, units, "batch_id", "idx").select(
                "id", *[F.col(c).cast(contract.spec(c).dtype).alias(c) for c in contract.insert_columns])
    return plan


def _first_ids(loading: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """The first new id of every loading batch: each table's ids go on from its largest, batches in order of arrival."""
    before = running_total(loading.select("table_name", "received_at", "batch_id", "accepted"),
                           ["table_name", "received_at", "batch_id"], ["accepted"])
    last = reduce(DataFrame.unionByName, [df.agg(F.coalesce(F.max("id"), F.lit(0)).alias("last"))
                                          .withColumn("table_name", F.lit(name)) for name, df in tables.items()])
    # One row per table.
    starts = before.groupBy("table_name").agg(F.min("accepted_before").alias("start")).join(F.broadcast(last), "table_name")
    return before.join(F.broadcast(starts), "table_name").select(
        "batch_id", (F.col("last") + F.col("accepted_before") - F.col("start") + 1).alias("first_id"))


OUTCOMES = "batch_outcomes"  # the log of a table store that holds them
OUTCOME_SCHEMA = "batch_id BIGINT, table_name STRING, status STRING, inserted BIGINT, rejected BIGINT"


def run_ingest(batches: DataFrame, store, run_id: str, parents_first: bool = True) -> DataFrame:
    """Ingest ``batches`` into ``store`` and return the per-batch outcomes.

    New rows of all tables, rejects and outcomes are committed together, so a
    run that dies changes nothing.  Running the same ``run_id`` again gives the
    same tables, ids and rejects as running it once.
    """
    own = [run_id]  # what an earlier attempt of this run loaded does not count
    with staged_run():
        plan = plan_ingest(batches, *(store.read(name, own) for name in ("departments", "jobs", "hired_employees")),
                           parents_first=parents_first)
        store.commit(plan.new_rows | {REJECTS: plan.rejects, OUTCOMES: plan.outcomes}, run_id)
    return store.read_load(OUTCOMES, run_id, OUTCOME_SCHEMA)


def batch_load_summary(outcomes: DataFrame) -> DataFrame:
    """Per target table: batches by status and rows inserted and rejected."""
    tables = outcomes.sparkSession.createDataFrame([(n,) for n in CONTRACTS], "table_name string")
    named = outcomes.withColumn("table_name", F.when(F.col("table_name").isin(*CONTRACTS), F.col("table_name")))
    agg = named.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("batches"),
        F.count_if(F.col("status") == "loaded").alias("loaded"),
        F.count_if(F.col("status") == "voided").alias("voided"),
        F.count_if(F.col("status") == "refused").alias("refused"),
        F.sum("inserted").cast("bigint").alias("inserted"),
        F.sum("rejected").cast("bigint").alias("rejected"))
    full = tables.join(agg, tables["table_name"].eqNullSafe(agg["table_name"]), "full") \
        .select(F.coalesce(tables["table_name"], agg["table_name"]).alias("table_name"),
                "batches", "loaded", "voided", "refused", "inserted", "rejected")
    return full.fillna(0, ["batches", "loaded", "voided", "refused", "inserted", "rejected"])


def replay_voided(batches: DataFrame, store, outcomes: DataFrame, run_prefix: str) -> DataFrame:
    """Re-apply voided hire batches, round after round, until a round loads nothing.

    After parent rows arrive (for example from a landing load of departments
    or jobs), a batch voided only for a missing parent may now load.  Each
    round re-judges the batches still voided against the tables as they stand;
    the loop ends at the first round that loads no batch, so it stops after at
    most one round per newly loadable batch.  Returns one row per round.
    """
    spark = batches.sparkSession
    pending = outcomes.where((F.col("status") == "voided") & (F.col("table_name") == HIRED_EMPLOYEES.name)) \
        .select("batch_id")
    rounds = []
    for r in itertools.count(1):
        todo = batches.join(pending, "batch_id", "left_semi")
        tried = todo.count()
        if tried == 0:
            break
        result = run_ingest(todo, store, f"{run_prefix}-round-{r:03d}")
        stats = result.agg(F.count_if(F.col("status") == "loaded").alias("loaded"),
                           F.sum("inserted").alias("inserted")).first()
        rounds.append((r, tried, int(stats["loaded"] or 0), tried - int(stats["loaded"] or 0),
                       int(stats["inserted"] or 0)))
        if not stats["loaded"]:
            break
        pending = result.where(F.col("status") == "voided").select("batch_id")
    return spark.createDataFrame(rounds, "round int, batches bigint, loaded bigint, still_voided bigint, "
                                         "inserted bigint")


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB, over the input tables as views under their own names).

RETRIED_BATCHES_SQL = """
SELECT (list(batch_id ORDER BY received_at, batch_id))[1] AS first_batch,
       list(batch_id ORDER BY received_at, batch_id) AS batch_ids, count(*)::BIGINT AS copies
FROM insert_batches GROUP BY payload HAVING count(*) >= 2"""
