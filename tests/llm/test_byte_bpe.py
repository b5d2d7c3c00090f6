"""Byte-level BPE against a library with the same ranks, and back to the text."""

import base64
import os
import random

import pytest
import tiktoken

from hirespark.llm.byte_bpe import SPLIT, decode_ids, encode_texts, merge_pairs, parse_ranks, read_rank_file

from .texts import ODD_TEXTS, documents, prose


@pytest.fixture(scope="module")
def rank_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_ids_equal_the_library_and_decode_to_the_text(spark, rank_file):
    draw = random.Random(5)
    signs = ["a", "the", "Ing", " ", "  ", "\n", "\r\n", "é", "𝒳", "17", "'s", "'LL", "<|endoftext|>", "\x1c", " ", "-", "x" * 70]
    texts = [*ODD_TEXTS, *("".join(draw.choices(signs, k=60)) for _ in range(100)), prose(1, 300), "ab" * 40_000, " " * 50_000,
             "".join(draw.choices("abcdefgh", k=100_000))]
    library = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=parse_ranks(read_rank_file(rank_file)), special_tokens={})
    docs = documents(spark, texts).withColumnRenamed("score", "ids").selectExpr("*", "'own' decoded")
    out = decode_ids(encode_texts(docs, rank_file), rank_file)
    assert out.columns == ["doc_id", "lang", "source", "n_chars", "size", "ids", "decoded"]
    rows = out.collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r.doc_id] or ""
        assert r.ids == library.encode_ordinary(text) and bytes(r.decoded) == text.encode()


def test_merges_take_the_lowest_rank_leftmost_first():
    def by_scanning(data, ranks):
        parts = [bytes([b]) for b in data]
        while True:
            pairs = [(ranks[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in ranks]
            if not pairs:
                return [ranks[p] for p in parts]
            i = min(pairs)[1]
            parts[i: i + 2] = [parts[i] + parts[i + 1]]

    draw = random.Random(8)
    for _ in range(200):
        tokens = {"".join(draw.choices("abc", k=draw.randrange(2, 5))).encode() for _ in range(12)}
        order = [b"a", b"b", b"c", *sorted(tokens, key=lambda t: draw.random())]
        ranks = {t: i for i, t in enumerate(order)}
        data = "".join(draw.choices("abc", k=draw.randrange(1, 40))).encode()
        assert merge_pairs(data, ranks) == by_scanning(data, ranks)


def test_small_rank_files_missing_ids_and_empty_tables(spark, tmp_path):
    path = tmp_path / "ranks"
    path.write_bytes(b"\n".join(base64.b64encode(bytes([i])) + b" %d" % i for i in range(256)) + b"\n")
    assert encode_texts(documents(spark, ["hé"]), str(path)).first().ids == [104, 195, 169]
    assert encode_texts(documents(spark, []), str(path)).count() == 0
    ids = spark.createDataFrame([(None,), ([],)], "ids array<int>")
    assert [r.decoded for r in decode_ids(ids, str(path)).collect()] == [None, b""]
