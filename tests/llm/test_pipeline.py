"""The training-data stages on a small input folder."""

import corpus_pipeline

from .texts import documents, prose


def test_stages_keep_columns_and_filter(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, small_dir)
        assert out.columns == docs.columns and out.count() <= docs.count(), name
        docs = spark.createDataFrame(out.collect(), out.schema)
    mixed = corpus_pipeline.run(spark, small_dir)
    assert 0 < mixed.count() <= docs.count() < before
    assert {"text", "taken", "target"} <= set(mixed.columns)


def test_odd_rows_pass_through(spark, odd_dir):
    assert corpus_pipeline.run(spark, odd_dir).count() > 0


def test_near_duplicates_are_judged_by_five_word_shingles(spark):
    words = [f"w{i}" for i in range(42)]
    edited = words[:20] + ["changed"] + words[21:]   # 35 of 43 four-word shingles are shared, 33 of 43 five-word ones
    docs = documents(spark, [" ".join(words), " ".join(edited), " ".join(words).upper()])
    kept = corpus_pipeline.remove_near_duplicates(spark, docs, "")
    assert {r.doc_id for r in kept.collect()} == {0, 1}


def test_near_duplicates_are_rows_whatever_their_ids(spark):
    rows = [(5, "a b c d e f"), (5, "a b c d e f"), (5, "its own text"), (3, "A b c d e f"), (None, "no id"), (None, "no id"),
            (None, None)]
    kept = corpus_pipeline.remove_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(map(str, map(tuple, kept.collect()))) == sorted(map(str, [rows[i] for i in (2, 3, 4, 6)]))


def test_all_stages_keep_rows_without_ids_and_with_columns_of_their_own(spark, tmp_path):
    texts = [f"{prose(i, 30 + i)}" for i in range(40)]
    rows = [(None if i % 4 == 0 else i // 2, t, f"s{i % 3}", i, "own", -1, 0.5, i) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, source string, n long, row string, size int, target double, taken long") \
        .write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, str(tmp_path))
        assert out.columns == docs.columns and out.count() == len(rows), name
    mixed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.n for r in mixed if r.doc_id is None} and len({r.n for r in mixed}) == len(mixed)
    for source in ("s0", "s1", "s2"):
        of_source = [r for r in mixed if r.source == source]
        assert abs(sum(r.taken for r in of_source) - of_source[0].target) <= 1
        assert all(r.taken <= 2 * r["size"] and r["size"] == len(r.text.split()) for r in of_source)
