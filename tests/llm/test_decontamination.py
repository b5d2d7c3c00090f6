"""Benchmark items planted in made-up documents, whole, edited and shuffled."""

import random

import numpy as np

from hirespark.llm.decontamination import common_subsequence, drop_leaked, find_leaks, hashed, index_items

from .texts import ODD_TEXTS, documents, prose


def test_planted_items_are_found_and_clean_documents_left(spark):
    draw = random.Random(5)
    items = [prose(1000 + i, draw.randint(12, 70), 20000).strip() + " The end is here." for i in range(30)]
    texts, planted = list(ODD_TEXTS), {}
    for i in range(200):
        text = prose(i, draw.randint(20, 600), 20000)
        if i % 4 == 0:
            item = i % 30
            words = items[item].split(" ")
            for _ in range(len(words) // 10 * (i % 8 == 0)):
                words[draw.randrange(len(words))] = "edited"
            at = draw.randrange(len(text))
            text = text[:at] + " " + " ".join(words).upper() + " " + text[at:]
            planted[len(texts)] = item
        texts.append(text)
    docs = documents(spark, texts)
    benchmark = spark.createDataFrame([*enumerate(items), (98, None), (99, "too short"), (None, "")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in find_leaks(docs, benchmark).collect()} == set(planted.items())
    kept = drop_leaked(docs, benchmark)
    assert kept.schema == docs.schema
    assert {r.doc_id for r in kept.collect()} == set(range(len(texts))) - set(planted)


def test_longest_common_subsequence():
    def plain(a, b):
        row = [0] * (len(b) + 1)
        for x in a:
            last = row[:]
            for j, y in enumerate(b):
                row[j + 1] = last[j] + 1 if x == y else max(row[j], last[j + 1])
        return row[-1]

    draw = random.Random(8)
    for _ in range(200):
        a, b = (draw.choices("abcde", k=draw.randint(1, 30)) for _ in range(2))
        assert common_subsequence(a, b) == plain(a, b)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    docs = documents(spark, ["some text", None])
    assert find_leaks(docs, none).count() == 0 and drop_leaked(docs, none).count() == 2
    one = spark.createDataFrame([(1, prose(1, 20))], "item_id long, text string")
    assert find_leaks(documents(spark, []), one).count() == 0


def test_frequent_long_and_short_items_are_found(spark):
    items = {1: prose(1, 30, 20000), 2: prose(2, 700, 20000), 3: "Capital of Peru?", 4: "Capital of Chile?", 5: prose(3, 400, 20000)}
    edited = [w if i % 5 else "edited" for i, w in enumerate(items[5].split())]
    texts, planted = [], set()
    for i in range(120):
        text = prose(100 + i, 200, 20000)
        for item, every, held in ((1, 3, items[1]), (2, 40, items[2]), (3, 30, "the capital\nof  PERU? Lima"), (5, 50, " ".join(edited))):
            if i % every == 0:
                text += " " + held + " " + prose(900 + i, 50, 20000)
                planted.add((i, item))
        texts.append(text + " of Chile? capital")
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    found = find_leaks(documents(spark, texts), benchmark)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == planted


def test_passages_of_all_documents_shape_the_space(spark):
    # One pair of words fills the documents in the upper half of the ids by hash, 49 other pairs the rest.
    words = [f"word{i}" for i in range(100)]
    docs = spark.range(12_000).selectExpr(
        "id doc_id", "int(if(pmod(xxhash64(id), 1 << 20) >= 1 << 19, 0, 1 + id % 49)) pair").selectExpr(
        "doc_id", "repeat(concat('word', 2 * pair, ' word', 2 * pair + 1, ' '), 20) text")
    benchmark = spark.createDataFrame([(1, " ".join(words))], "item_id long, text string")
    space, = index_items(docs, benchmark).spaces
    assert space.basis.shape[1] < 50
    pair = np.isin(space.hashes, hashed(["word0 word1"]).hashes) * space.weights
    assert np.linalg.norm(pair @ space.basis) > 0.99 * np.linalg.norm(pair)
