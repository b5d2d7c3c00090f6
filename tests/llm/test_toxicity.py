"""Toxicity scores on held-out rows of made-up text with made-up insults."""

import random

import numpy as np
import pyarrow as pa

from hirespark.llm.text_batches import text_slices
from hirespark.llm.toxicity import WINDOW, drop_toxic, fit_toxicity, score_toxicity, window_starts

from .texts import ODD_TEXTS, documents, prose

INSULTS = ["blorkhead", "snivelgit", "mudbrain"]  # made up for the test


def test_held_out_texts_are_told_apart(spark):
    draw = random.Random(4)
    texts = []
    for i in range(600):
        w = prose(i, 80, 5000).split(" ")
        for _ in range(3 * (i % 5 == 0)):
            w.insert(draw.randrange(len(w)), draw.choice(INSULTS))
        texts.append(" ".join(w))
    texts += ODD_TEXTS
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(400)] + [(0, 0), (3, None), (None, 1), (9999, 1)],
                                   "doc_id long, toxic int")
    model = fit_toxicity(docs, labels)
    scores = {r.doc_id: r.score for r in score_toxicity(docs, model).collect()}
    assert len(scores) == len(texts) and all(0 <= s <= 1 for s in scores.values())
    right = sum((scores[i] >= 0.7) == (i % 5 == 0) for i in range(400, 600))
    assert right >= 195
    long = ["".join(draw.choices("abcdefghijklmnopqrstuvwxyz   ", k=500_000)), prose(7, 70_000, 5000)]
    long += [long[1] + " " + " ".join(INSULTS) + " " + long[1]]
    assert [r.score >= 0.7 for r in score_toxicity(documents(spark, long), model).orderBy("doc_id").collect()] == [False, False, True]
    kept = drop_toxic(docs, model)
    assert kept.schema == docs.schema
    assert {r.doc_id for r in kept.collect()} == {i for i, s in scores.items() if s < 0.7}


def test_no_labels_and_no_documents(spark):
    docs = documents(spark, ["a text", None])
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    model = fit_toxicity(docs, labels)
    assert all(r.score < 0.7 for r in score_toxicity(docs, model).collect())
    assert score_toxicity(documents(spark, []), model).count() == 0


def test_windows_cover_every_text_and_do_not_mix_documents():
    texts = pa.array(["", "ab " * 3000, "x" * 9000, "", "short"])
    (piece,) = text_slices([pa.RecordBatch.from_arrays([texts], names=["text"])])
    starts = window_starts(piece)
    assert set(piece.offsets) <= set(starts) and starts[-1] == piece.offsets[-1]
    assert np.diff(starts).max() <= WINDOW + 64
    inner = [s for s in starts if s not in piece.offsets and s < 9000]
    assert inner and all(piece.data[s] == 32 for s in inner)
