"""Source targets against step-by-step resharing, and the words that the sample takes."""

import pytest
from pyspark.sql import functions as F

from hirespark.llm.source_mix import mix_sources

from .texts import ODD_TEXTS, documents, prose, words


def targets_by_hand(sizes):
    """Share by weight, cap at twice the source, share the excess again, until nothing is above."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    total, full = 1.5 * sum(sizes.values()), {}
    while True:
        rest = [s for s in names if s not in full]
        level = (total - sum(full.values())) / max(1, sum(weight[s] for s in rest))
        above = [s for s in rest if weight[s] * level > 2 * sizes[s]]
        if not above:
            return full | {s: weight[s] * level for s in rest}
        full |= {s: 2.0 * sizes[s] for s in above}


def check(spark, docs, texts):
    rows = mix_sources(docs).collect()
    assert len(rows) == len(texts)
    source = {r.doc_id: r.source for r in docs.select("doc_id", "source").collect()}
    sizes, taken, target = {}, {}, {}
    for r in rows:
        s = source[r.doc_id]
        assert r["size"] == len(words(texts[r.doc_id])) and 0 <= r.taken <= 2 * r["size"]
        sizes[s] = sizes.get(s, 0) + r["size"]
        taken[s] = taken.get(s, 0) + r.taken
        target[s] = r.target
    want = targets_by_hand(sizes)
    for s in sizes:
        assert target[s] == pytest.approx(want[s]) and abs(taken[s] - want[s]) <= 1
    assert sorted(map(tuple, mix_sources(docs.repartition(3)).collect())) == sorted(map(tuple, rows))


def test_targets_and_words_taken(spark):
    texts = ODD_TEXTS + [prose(i, 5 * i + (3000 if i == 7 else 0)) for i in range(60)]
    check(spark, documents(spark, texts), texts)


def test_no_words_at_all(spark):
    texts = [None, "", " "]
    assert [r.taken for r in mix_sources(documents(spark, texts)).collect()] == [0, 0, 0]
    assert mix_sources(documents(spark, [])).count() == 0


def test_reruns_agree_when_ids_are_missing_or_repeat(spark):
    texts = [prose(i, 10 + i % 9) for i in range(300)]
    rows = [(None if i % 2 else 7, t, "a" if i % 3 else "b") for i, t in enumerate(texts)] + [(7, texts[0], "b")] * 3
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("n", F.xxhash64("text"))
    results = [sorted((r.row, r.taken) for r in mix_sources(d, row="n").collect())
               for d in (docs, docs.repartition(7), docs.orderBy(F.rand(3)).repartition(2))]
    assert results[0] == results[1] == results[2] and len(results[0]) == len(rows)


def test_longer_documents_are_likelier_to_be_taken(spark):
    texts = [prose(i, 20 if i % 2 else 80) for i in range(2000)]
    docs = spark.createDataFrame([(i, t, "ab"[i % 4 < 1]) for i, t in enumerate(texts)], "doc_id long, text string, source string")
    rows = [r for r in mix_sources(docs, weights=(1,), share=0.5).collect()]
    share = [sum(r.taken > 0 for r in rows if r.doc_id % 2 == odd) / 1000 for odd in (0, 1)]
    assert share[0] > 1.5 * share[1] > 0
