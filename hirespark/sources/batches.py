"""Insert batches: JSON request bodies ``{"table_name": ..., "rows": [...]}``.

The payload is parsed once into a variant, which keeps JSON types apart and
returns null for invalid text or repeated keys.  The envelope verdict is an
ordered ``CASE`` over that variant.  Passing batches are unpacked with
``posexplode`` into one row per entry with its 0-based position; the entry's
original JSON text (key order kept) comes from a second, schema-driven parse
of the same payload that captures each entry as raw text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirespark.contracts import CONTRACTS
from hirespark.functions.json_types import entry_type_of_name, with_type_name, with_type_names

MAX_BATCH_ROWS = 1000
ENVELOPE_REASONS = ("invalid_json", "not_object", "missing_table_name", "empty_rows",
                    "rows_not_list", "too_many_rows", "unknown_table")


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition ``df`` when it arrives in fewer partitions than the cluster has cores.

    Large inputs already come in many file splits and are left alone; a small
    file of large payloads is spread so parsing uses every core.  With
    ``keys`` the rows are hash-partitioned on them; without, round-robin,
    which reads no extra column and cannot be skewed by a hot value.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores, *keys) if keys else df.repartition(cores)
    return df


def parse_envelopes(batches: DataFrame, max_rows: int = MAX_BATCH_ROWS) -> DataFrame:
    """Adds ``doc`` (variant), ``rows_doc``, ``table_name``, ``n_rows`` and ``reason`` (null when the envelope passes)."""
    base = [F.col(f"`{c}`") for c in batches.columns]
    df = batches.select(*base, F.try_parse_json("payload").alias("doc"))
    df = df.select(*base, "doc", F.try_variant_get("doc", "$.rows", "variant").alias("rows_doc"),
                   F.try_variant_get("doc", "$.table_name", "variant").alias("__tn"))
    df = with_type_names(df, {"__doc_t": F.col("doc"), "__rows_t": F.col("rows_doc"), "__tn_t": F.col("__tn")})
    table_name = F.when(F.col("__tn_t") == "str", F.try_variant_get("__tn", "$", "string"))
    n_rows = F.when(F.col("__rows_t") == "list", F.json_array_length(F.to_json("rows_doc"))).cast("bigint")
    df = df.select("*", table_name.alias("table_name"), n_rows.alias("n_rows"))
    tn_t, rows_t = F.col("__tn_t"), F.col("__rows_t")
    reason = (
        F.when(F.col("doc").isNull(), "invalid_json")
        .when(F.col("__doc_t") != "dict", "not_object")
        .when(tn_t.isNull() | (tn_t == "null") | ((tn_t == "str") & (F.col("table_name") == "")),
              "missing_table_name")
        .when(rows_t.isNull() | (rows_t == "null") | (F.col("n_rows") == 0), "empty_rows")
        .when(rows_t != "list", "rows_not_list")
        .when(F.col("n_rows") > max_rows, "too_many_rows")
        .when(F.col("table_name").isNull() | ~F.col("table_name").isin(*CONTRACTS), "unknown_table")
    )
    helper = {"__tn", "__doc_t", "__rows_t", "__tn_t"}
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c not in helper], reason.alias("reason"))


def parse_batches(batches: DataFrame, max_rows: int = MAX_BATCH_ROWS) -> DataFrame:
    """Envelopes plus, for passing batches, ``raw_rows``: each entry's JSON text.

    Everything later steps need from the payload comes out of this one pass
    (the variant of ``rows`` and the raw entry texts), so a caller can stage
    the result once and drop the payload.
    """
    env = parse_envelopes(batches, max_rows)
    raw = F.from_json("payload", "struct<rows: array<string>>").getField("rows")
    return env.withColumn("raw_rows", F.when(F.col("reason").isNull(), raw))


def unpack_entries(envelopes: DataFrame, outer: bool = False) -> DataFrame:
    """One row per entry of passing batches: batch columns plus ``idx``, ``entry`` and ``raw``.

    With ``outer`` a refused batch keeps one row without an entry, and all rows
    keep the batch's ``reason``.

    The entries as variants and as raw text are zipped and exploded together,
    so each output row carries only its own entry.
    """
    passing = envelopes
    if "raw_rows" in passing.columns:
        raw_rows = F.col("raw_rows")
    else:
        raw_rows = F.from_json("payload", "struct<rows: array<string>>").getField("rows")
    dropped = ("doc", "rows_doc", "payload", "raw_rows") + (() if outer else ("reason",))
    keep = [c for c in passing.columns if c not in dropped]
    pairs = F.arrays_zip(F.try_variant_get("rows_doc", "$", "array<variant>").alias("entry"), raw_rows.alias("raw"))
    # Refused batches yield no entries; the verdict is read, not recomputed.
    pairs = F.when(F.col("reason").isNull(), pairs)
    exploded = passing.select(*keep, (F.posexplode_outer if outer else F.posexplode)(pairs).alias("idx", "__pair"))
    exploded = exploded.select(*keep, F.col("idx").cast("int").alias("idx"), F.col("__pair.entry").alias("entry"),
                               F.col("__pair.raw").alias("__raw"))
    exploded = with_type_name(exploded, F.col("entry"), "__name")
    etype = entry_type_of_name("__name")
    # Objects and arrays keep their written text; scalars are re-encoded so
    # strings stay quoted JSON.
    raw_json = F.when(etype.isin("object", "array"), F.col("__raw")).otherwise(F.to_json("entry"))
    return exploded.select(*keep, "idx", "entry", raw_json.alias("raw"), etype.alias("entry_type"))
