"""Removal of repeated passages against a table of all 200-byte strings."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from hirespark.llm import repeated_passages
from hirespark.llm.repeated_passages import remove_repeats

from .texts import ODD_TEXTS, documents, prose


def by_hand(texts):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + 200] for d in data for i in range(len(d) - 199))
    rows = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - 199):
            if seen[d[i:i + 200]] > 1:
                gone[i:i + 200] = b"\1" * 200
        kept = bytes(b for b, g in zip(d, gone) if not g)
        spans = sum(g and not before for g, before in zip(gone, b"\0" + gone))
        rows.append((len(d), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return rows


def corpus():
    draw, texts = random.Random(9), ODD_TEXTS + ["ab" * 300, "é" * 150, "x" * 199, "y" * 200]
    passages = [prose(500 + i, 60)[: draw.randint(195, 330)] for i in range(6)] + ["a long é line " * 20]
    for i in range(120):
        text = prose(i, draw.randint(10, 150))
        for _ in range(draw.randint(0, 3)):
            at = draw.randrange(len(text))
            text = text[:at] + draw.choice(passages) + text[at:]
        texts.append(text)
    return texts + texts[-5:] + [texts[-8][:-1] + "!", texts[-9][1:]]


def test_pieces_hold_every_string_once_however_texts_are_cut(monkeypatch):
    texts = [t.encode() for t in corpus() if t]
    data = np.frombuffer(b"".join(texts), np.uint8)
    offsets = np.cumsum([0] + [len(t) for t in texts])
    want = [i for a, b in zip(offsets, offsets[1:]) for i in range(a, b - 199)]
    for segment in (repeated_passages.SEGMENT, 777):
        monkeypatch.setattr(repeated_passages, "SEGMENT", segment)
        found = [np.arange(s, s + n) for part in repeated_passages.pieces_of(data, offsets) for s, n in zip(part[0], part[1])]
        assert np.concatenate(found).tolist() == want


@pytest.mark.parametrize("crowded", [repeated_passages.CROWDED, 3])
def test_removed_bytes_match_a_table_of_all_strings(spark, monkeypatch, crowded):
    monkeypatch.setattr(repeated_passages, "CROWDED", crowded)
    texts = corpus()
    rows = remove_repeats(documents(spark, texts)).collect()
    assert len(rows) == len(texts)
    assert {r.doc_id: tuple(r)[1:] for r in rows} == dict(enumerate(by_hand(texts)))


def test_no_rows(spark):
    assert remove_repeats(documents(spark, [])).count() == 0
