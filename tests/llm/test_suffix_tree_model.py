"""Language-model scores: the word model by hand, the tree against a plain lookup and on held-out text."""

import math
import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from hirespark.llm import suffix_tree_model as model

from .texts import ODD_TEXTS, documents, lower_ascii, prose, words


def test_word_model_matches_a_plain_count(spark, monkeypatch):
    monkeypatch.setattr(model, "COMMON_WORDS", 50)  # so that both ways of looking words up are used
    texts = ODD_TEXTS + [prose(i, 200, 3000) for i in range(120)] + [prose(3, 200, 3000)]
    rows = model.score_texts(documents(spark, texts), "doc_id % 4 = 1").collect()
    tokens = {i: words(lower_ascii(t or "")) + ["\n"] for i, t in enumerate(texts)}
    counts = Counter(t for i, ts in tokens.items() if i % 4 != 1 for t in ts)
    n = sum(counts.values())
    whole = n + 0.1 * (len(counts) + 1)
    assert len(rows) == len(texts)
    for r in rows:
        ts = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(ts), sum(t in counts for t in ts), n)
        assert r.held_out == (r.doc_id % 4 == 1)
        assert r.base_score == pytest.approx(sum(math.log10((counts[t] + 0.1) / whole) for t in ts))
        assert r.score < 0


def test_tree_comes_near_the_true_probability_of_new_words(spark):
    draw = random.Random(2)
    parts = ["ther", "ing", "on", "ed", "sha", "ly", "wer", "est", "ion", "un"]
    sizes = [[draw.randint(3, 6) for _ in range(150)] for _ in range(200)]
    texts = [" ".join("".join(draw.choices(parts, k=k)) for k in ks) for ks in sizes]
    held = [r for r in model.score_texts(documents(spark, texts), "doc_id % 4 = 1").collect() if r.held_out]
    true = {i: -sum(k + math.log10(4) for k in ks) for i, ks in enumerate(sizes)}
    assert len(held) == 50 and all(r.score > 1.1 * true[r.doc_id] for r in held)


def test_longest_kept_context_scores_the_byte():
    code = lambda text: int.from_bytes(text.encode(), "big")
    states = pd.DataFrame([(0, code("a"), 6, 8), (0, code("b"), 2, 8), (1, code("ab"), 3, 4), (2, code("cab"), 1, 1)],
                          columns=["level", "pair", "n", "total"])
    got = model.SuffixTree(states).log10(np.array([code("xxxxcb"), code("xxxxab"), code("xxxcab"), code("xxxxac")], np.uint64))
    b = (2 + 2 / 256) / 10
    after_a = (3 + b) / 5
    unseen = 1 / 5 * 2 / 10 / 256
    assert got == pytest.approx([math.log10(p) for p in (b, after_a, (1 + after_a) / 2, unseen)])


def test_empty_table(spark):
    assert model.score_texts(documents(spark, []), "false").count() == 0
