"""From raw documents to a training mix, in five stages.

Every stage takes ``(spark, docs, sf_dir)`` and works on all rows that the
stage before it kept.  ``sf_dir`` holds the side tables ``labels`` and
``benchmark`` as ``<table>.parquet``.  All stages but the last return the
columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirespark.llm.decontamination import drop_leaked
from hirespark.llm.near_duplicates import near_duplicate_groups
from hirespark.llm.secrets import redact_secrets
from hirespark.llm.source_mix import mix_sources
from hirespark.llm.toxicity import drop_toxic, fit_toxicity
from hirespark.session import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a classifier trained on the labelled ones rejects."""
    return drop_toxic(docs, fit_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))


def numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` written with a number for each row, in a new column whose name is returned.

    Ids may be missing or repeat, so stages match rows by these numbers.
    """
    name = "row"
    while name in docs.columns:
        name += "_"
    return materialize(docs.withColumn(name, F.monotonically_increasing_id()), "numbered-rows"), name


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group alike in five-word shingles, the one with the smallest id; ids may be missing or repeat."""
    rows, row = numbered(docs)
    groups = near_duplicate_groups(rows.select(F.col(row).alias("doc_id"), "text"), shingle=5) \
        .select(F.col("doc_id").alias(row), "component_id")
    first = groups.join(rows.select(row, "doc_id"), row).groupBy("component_id").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", row))[row].alias(row))
    return rows.join(first, row, "left_semi").drop(row)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return drop_leaked(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep all documents, with secrets replaced in the text and the text's length, if stored, brought up to date."""
    masked = redact_secrets(docs)
    if "n_chars" not in docs.columns:
        return masked
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of the training mix with ``taken``, the words to take from each, repeats counted.

    The columns size, source_size, target and taken replace any of these names.
    """
    rows, row = numbered(docs)
    mix = mix_sources(rows, row=row).where("taken > 0").drop("doc_id").withColumnRenamed("row", row)
    return rows.drop(*(c for c in mix.columns if c != row)).join(mix, row).drop(row)


STAGES = [
    ("toxicity", remove_toxic),
    ("near duplicates", remove_near_duplicates),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("secrets", mask_secrets),
    ("source mix", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; each result is written and read again by the next stage."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
