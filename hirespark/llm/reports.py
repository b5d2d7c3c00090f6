"""Corpus operators applied to a folder of input tables.

Each function takes ``(spark, root)``, reads whole tables stored as
``<table>.parquet`` under ``root``, and returns the operator's full result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from hirespark.llm import (byte_bpe, collocations, decontamination, host_reputation, near_duplicates, private_spans,
                           repeated_passages, repetition, secrets, source_mix, spelling_variants, suffix_tree_model, toxicity)


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def fold(of: int) -> str:
    """SQL for the fold of a document, 0 to ``of`` - 1, from a checksum of its id."""
    return f"crc32(binary(string(doc_id))) % {of}"


def private_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document."""
    return private_spans.find_private_spans(_table(spark, root, "documents"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group of every document, and whether it is the one to keep."""
    return near_duplicates.near_duplicate_groups(_table(spark, root, "documents"), shingle=4)


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of all sources by weight takes from every document."""
    return source_mix.mix_sources(_table(spark, root, "documents"))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every document; a tenth of them is held out from training."""
    return suffix_tree_model.score_texts(_table(spark, root, "documents"), f"{fold(10)} = 0")


def toxicity_model(spark: SparkSession, root: str) -> toxicity.ToxicityModel:
    """The classifier trained on the labelled documents outside the held-out third."""
    labels = _table(spark, root, "labels").where(f"{fold(3)} <> 1")
    return toxicity.fit_toxicity(_table(spark, root, "documents"), labels)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, with the held-out third marked."""
    scores = toxicity.score_toxicity(_table(spark, root, "documents"), toxicity_model(spark, root))
    return scores.selectExpr("doc_id", f"coalesce({fold(3)} = 1, false) held_out", "score",
                             f"int(score >= {toxicity.REJECT_AT}) predicted")


def repetition_rules(spark: SparkSession, root: str) -> DataFrame:
    """Repetition counts of every document, and whether the rules keep it."""
    return repetition.judge_repetition(_table(spark, root, "documents"))


def secret_scan(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document."""
    return secrets.scan_secrets(_table(spark, root, "documents"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a benchmark item or a paraphrase of one."""
    return decontamination.find_leaks(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Verdict on the URL of every page."""
    return host_reputation.judge_urls(_table(spark, root, "pages"))


def repeated_passage_removal(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the passages that also stand elsewhere."""
    return repeated_passages.remove_repeats(_table(spark, root, "documents"))


def token_ids(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document, with digests of their ids and of the text they decode to.

    ``tokenizer_dir`` holds the ranks; by default TOKENIZER_DIR names it.
    """
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = _table(spark, root, "documents").selectExpr("cast(doc_id as long) doc_id", "text")
    return byte_bpe.decode_ids(byte_bpe.encode_texts(docs, ranks), ranks).selectExpr(
        "doc_id", "bigint(size(ids)) n_tokens", "sha2(array_join(cast(ids as array<string>), ' '), 256) ids_sha256",
        "sha2(decoded, 256) decoded_sha256")


def spelling_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every frequent word with the form and the root that it is a variant of."""
    return spelling_variants.spelling_forms(spelling_variants.word_counts(_table(spark, root, "documents")))


def phrases_by_language(spark: SparkSession, root: str) -> DataFrame:
    """The phrases of each language whose words most belong together."""
    return collocations.find_collocations(_table(spark, root, "documents"))
