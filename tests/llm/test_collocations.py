"""Collocations against counting every phrase by hand."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from hirespark.llm.collocations import PLACES, _joined, _pieces, _runs, find_collocations

from .texts import ODD_TEXTS, documents, lower_ascii


def by_hand(rows, min_count, top):
    phrases, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        for piece in re.split("[.,;:!?\x0a-\x0d]", lower_ascii(text or "")):
            words = re.findall("[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for n in range(1, 6):
                phrases[lang or "und"].update(tuple(words[i: i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, f in phrases.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        inside = {(q[i: i + n], a) for q, a in candidates.items() for n in range(2, len(q)) for i in range(len(q) - n + 1)}
        found = []
        for p, a in candidates.items():
            if (p, a) not in inside:
                score, k = min((1000 * a * total[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:top])]
    return sorted(out)


def test_phrases_equal_counting_by_hand(spark):
    draw, texts = random.Random(6), [*ODD_TEXTS]
    fixed = ["as a matter of fact", "New York", "é à la carte", "in\ttwo  words", "𝒳 ray", "ha ha ha ha ha ha ha"]
    for _ in range(150):
        parts = [draw.choice(fixed + ["a", "of", "the", "it", "York", "."]) for _ in range(80)]
        texts.append("".join(p + draw.choice([" "] * 9 + [", ", "\n", "; ", "\x0b"]) for p in parts))
    docs = documents(spark, texts).repartition(5)
    rows = [(r.text, r.lang) for r in docs.collect()]
    for min_count, top in ((20, 2000), (5, 40)):
        got = sorted(tuple(r) for r in find_collocations(docs, min_count, top=top).collect())
        want = by_hand(rows, min_count, top)
        assert got == want and len({len(r[2].split(" ")) for r in want}) >= 3


def test_products_beyond_64_bits_stay_exact(spark):
    from hirespark.llm.collocations import _scored
    a, n, l, r = 3_000_000_019, 10**15 + 7, 4 * 10**9 + 3, 5 * 10**9 + 9
    row = spark.createDataFrame([("en", "x y", a, n, [l, a], [r, a])],
                                "lang string, text string, a long, n long, heads array<long>, tails array<long>")
    assert _scored(row).first().score == 1000 * a * n // (l * r)


def test_nothing_frequent(spark):
    assert find_collocations(documents(spark, ["one two", None])).count() == 0
    assert find_collocations(documents(spark, [])).count() == 0


def test_places_are_joined_piece_by_piece():
    lengths = [0, 3, 0, PLACES, 5, PLACES + 1, 0, 2]
    ends = pa.array(np.cumsum([0, *lengths]), pa.int32())
    places = pa.ListArray.from_arrays(ends, pa.array(np.arange(sum(lengths)), pa.int32()))
    pieces = list(_pieces([pa.RecordBatch.from_arrays([places], names=["at"])]))
    assert pa.concat_arrays([p.column("at") for p in pieces]).equals(places)
    assert max(len(p.column("at").flatten()) for p in pieces if p.num_rows > 1) <= PLACES


def test_a_relation_holds_short_runs_instead_of_documents():
    at, phrases = np.array([0, 1, 2, 4, 6, 7, 9]), np.arange(10, 17, dtype=np.uint64)
    runs = _runs(at, phrases)
    assert runs.column("run").to_pylist() == [[10, 11, 12], [14, 15]]
    at, start, rest = _joined(runs)
    assert list(zip(start.tolist(), rest.tolist())) == [(10, 11), (11, 12), (14, 15)]
    assert _runs(at, start).column("run").to_pylist() == [[10, 11]]
    assert _runs(at[:0], start[:0]).num_rows == 0
