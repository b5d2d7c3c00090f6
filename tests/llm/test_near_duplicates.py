"""Near-duplicate groups against a comparison of all pairs."""

import random

from hirespark.llm import components, near_duplicates
from hirespark.llm.components import connected_components
from hirespark.llm.near_duplicates import near_duplicate_groups

from .texts import ODD_TEXTS, documents, lower_ascii, prose, words


def by_hand(texts):
    sets = []
    for t in texts:
        w = words(lower_ascii(t or ""))
        sets.append({tuple(w[i:i + 4]) for i in range(len(w) - 3)} if len(w) >= 4 else {tuple(w)} - {()})
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return [(len(s), g, g == i) for i, (s, g) in enumerate(zip(sets, group))]


def corpus():
    """Texts of many lengths with copies that differ in one to many words."""
    draw, texts = random.Random(11), list(ODD_TEXTS) + ["a a a a", "a a a a a", "b c d", "B  C\td", "ONE two"]
    for seed in range(40):
        base = prose(seed, draw.choice([5, 9, 17, 22, 60, 300]), 3000).split(" ")
        for _ in range(draw.choice([0, 1, 6])):
            copy = list(base)
            for _ in range(draw.choice([0, 1, 1, len(copy) // 40])):
                copy[draw.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
        texts.append(" ".join(base))
    return texts


def test_groups_match_all_pairs_in_one_block_and_in_many(spark, monkeypatch):
    texts = corpus()
    docs, want = documents(spark, texts), by_hand(texts)
    for block in (near_duplicates.BLOCK, 300):
        monkeypatch.setattr(near_duplicates, "BLOCK", block)
        rows = near_duplicate_groups(docs).collect()
        assert len(rows) == len(texts)
        assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == dict(enumerate(want))


def test_repeated_rows_null_ids_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "a b c d e"), (1, "a b c d e"), (1, "x"), (None, "A b c d e"), (None, None)],
                                 "doc_id long, text string")
    rows = near_duplicate_groups(docs).collect()
    assert sorted((r.doc_id or 0, r.n_shingles, r.component_id) for r in rows) == [
        (0, 0, None), (0, 2, 1), (1, 1, 1), (1, 2, 1), (1, 2, 1)]
    assert near_duplicate_groups(documents(spark, [])).count() == 0


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(61)} | {i: 100 for i in range(100, 140)}


def test_near_copies_among_texts_built_from_shared_phrases(spark, monkeypatch):
    draw = random.Random(4)
    phrases = [[f"p{i}w{j}" for j in range(6)] for i in range(12)]
    passages = [prose(500 + i, 60, 5000).split() for i in range(12)]
    texts = []
    for i in range(300):
        short = [w for p in draw.sample(phrases, 2) for w in p][: draw.choice([7, 8, 9])]
        long = [w for p in draw.sample(passages, 5) for w in p]
        texts += [" ".join(short), " ".join(long)]
        if i % 10 == 0:
            long[draw.randrange(len(long))] = "changed"
            texts += [" ".join([*short, "more"]), " ".join(long)]
    want = by_hand(texts)
    for listed in (near_duplicates.LISTED, 20):
        monkeypatch.setattr(near_duplicates, "LISTED", listed)
        rows = near_duplicate_groups(documents(spark, texts)).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == dict(enumerate(want))


def test_components_take_no_rounds_if_a_task_can_join_all_edges(spark, monkeypatch):
    written, write = [], components.materialize
    monkeypatch.setattr(components, "materialize", lambda df, purpose: written.append(purpose) or write(df, purpose))
    edges = spark.range(3000).selectExpr("if(id % 1000 = 0, null, id - 1) a", "id b")
    want = {i: i - i % 1000 for i in range(3000)}
    assert {r.node: r.component for r in connected_components(edges).collect()} == want
    assert len(written) == 2
    monkeypatch.setattr(components, "TASK_EDGES", 500)
    assert {r.node: r.component for r in connected_components(edges).collect()} == want
    assert len(written) > 4
