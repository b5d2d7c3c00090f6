"""Words one edit apart, and the forms they lead to, against a comparison of all pairs."""

import random
import re
import zlib
from collections import Counter

from hirespark.llm.spelling_variants import near_words, spelling_forms, word_counts

from .texts import ODD_TEXTS, documents, lower_ascii, prose


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def made_up_words(seed, n, letters="abé𝒳", longest=9):
    draw = random.Random(seed)
    words = {"".join(draw.choices(letters, k=draw.randrange(1, longest))) for _ in range(n)}
    return {w: draw.randrange(3, 60) for w in words}


def test_near_words_equal_a_comparison_of_all_pairs_however_groups_are_split(spark):
    words = made_up_words(1, 500)
    words |= {"prefix" + w: n for w, n in made_up_words(2, 200).items()} | {w + "suffix": n for w, n in made_up_words(3, 200).items()}
    want = {(a, b, words[b]) for a in words for b in words if a != b and one_edit(a, b)}
    table = spark.createDataFrame(list(words.items()), "word string, n long")
    for most in (20_000, 40):
        got = [tuple(r) for r in near_words(table, most_words=most).collect()]
        assert len(got) == len(set(got)) and set(got) == want


def test_forms_and_roots(spark):
    words = {"house": 100, "hoise": 40, "hoisy": 20, "hose": 49, "hause": 51, "other": 9, "othar": 3, "othbr": 3, "athbr": 100}
    got = {r.word: r for r in spelling_forms(spark.createDataFrame(list(words.items()), "word string, n long")).collect()}
    assert {w: (r.form, r.root, r.n_near, r.form_n) for w, r in got.items()} == {
        "house": (None, "house", 3, None), "hoise": ("house", "house", 3, 100), "hoisy": ("hoise", "house", 1, 40),
        "hose": ("house", "house", 2, 100), "hause": (None, "hause", 1, None), "other": (None, "other", 2, None),
        "othar": ("other", "other", 2, 9), "othbr": ("athbr", "athbr", 3, 100), "athbr": (None, "athbr", 1, None)}


def test_words_are_counted_with_their_slips(spark):
    texts = [*ODD_TEXTS, *(prose(i, 200, 60) for i in range(30)), "Été ÉTÉ étéÀÿ×word÷ WORDS words Words", "x" * 200_000]
    counts = Counter()
    for i, text in enumerate(texts):
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = lower_ascii(run)
            h = zlib.crc32(f"{i}:{run}".encode())
            counts[run[:h % len(run)] + run[h % len(run) + 1:] if h % 7 == 0 else run] += 1
    got = {r.word: r.n for r in word_counts(documents(spark, texts), every=7, min_length=2, min_count=2).collect()}
    assert got == {w: n for w, n in counts.items() if len(w) >= 2 and n >= 2}


def test_empty_tables_and_missing_ids(spark):
    assert spelling_forms(word_counts(documents(spark, []))).count() == 0
    docs = spark.createDataFrame([(None, "again again again"), (None, None)], "doc_id long, text string")
    assert [tuple(r) for r in spelling_forms(word_counts(docs)).collect()] == [("again", None, "again", 3, 0, None)]
