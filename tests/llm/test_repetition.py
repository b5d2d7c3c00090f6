"""Repetition rules against a word-by-word count."""

from collections import Counter

from hirespark.llm.repetition import judge_repetition

from .texts import ODD_TEXTS, documents, prose, words


def by_hand(text):
    text = text or ""
    w = words(text)
    windows = Counter(tuple(w[i:i + 3]) for i in range(len(w) - 2))
    inside = {i + j for i in range(len(w) - 2) if windows[tuple(w[i:i + 3])] > 1 for j in range(3)}
    seen, again = set(), 0
    for line in text.split("\n"):
        if words(line):
            again += line in seen
            seen.add(line)
    failed = len(w) < 50 or 100 * len(inside) > 50 * len(w)
    return (len(w), sum(map(len, w)), sum(text.count(c) for c in "#*$%&|<>"), again, len(inside), failed)


def test_counts_match_a_plain_count(spark):
    texts = ODD_TEXTS + [prose(i, 30 * i) for i in range(12)] + [prose(1, 40) * 3, "a b # | c\n" * 30, "x y z " * 400]
    rows = judge_repetition(documents(spark, texts)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert tuple(r)[1:7] == by_hand(texts[r.doc_id]), r.doc_id


def test_verdict_drops_repeated_passages_and_keeps_clean_text(spark):
    clean, passage = prose(5, 300, 5000), prose(6, 40, 5000)
    loop = prose(7, 160, 5000) + passage + prose(8, 20, 5000) + passage
    kept = {r.doc_id: r.kept for r in judge_repetition(documents(spark, [clean, loop, ""])).collect()}
    assert kept == {0: True, 1: False, 2: False}


def test_empty_table(spark):
    assert judge_repetition(documents(spark, [])).count() == 0
