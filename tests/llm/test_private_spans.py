"""Personal data by plain patterns; every address and number below is made up for the test."""

import hashlib
import random
import re

from hirespark.llm.private_spans import find_private_spans

from .texts import ODD_TEXTS, documents, prose


def luhn(digits):
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def digits(m):
    return re.sub("[^0-9]", "", m)


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15),
}


def by_hand(text):
    return {k: [f"{k}:{m.start()}:{m.end()}" for m in re.finditer(p, text or "") if ok(m[0])] for k, (p, ok) in RULES.items()}


TEXTS = [
    "𝒳 mail a.b@c.de, x@y, @z.de, a@b.c%d@e.f 1.2.3.4.5.6.7.8 256.1.1.1 001.002.003.0255",
    "card 4111 1111 1111 1111, 4111-1111-1111-1112 4111111111111111 9 1.2.3.4",
    "+1 (736) 555-2678 +12 +1 23 45 67 8) +4912345678901234567 ++49 30 1234567.",
    "a@b.c" * 300, "1" * 4000, "1.1" * 2000, "+1 (2" * 900, "x" * 30000 + "@", "9 " * 9000 + "1.2.3.4",
]


def test_fixed_formats_match_the_plain_patterns(spark):
    draw = random.Random(1)
    texts = ODD_TEXTS + TEXTS + [prose(2, 300)]
    texts += ["".join(draw.choices("01249.@+-() ab%é", k=300)) for _ in range(200)]
    rows = find_private_spans(documents(spark, texts)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        want = by_hand(texts[r.doc_id])
        assert (r.n_email, r.n_ip, r.n_card, r.n_phone) == tuple(map(len, want.values())), r.doc_id
        listed = sum(want.values(), [])
        assert r.base_sha256 == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert set(listed) <= set(r.spans.split(","))


def test_numbers_without_country_code_are_found_and_codes_left(spark):
    draw, texts = random.Random(3), []
    number = lambda: f"({draw.randrange(200, 999)}) 555-{draw.randrange(1000, 9999)}"
    for i in range(400):
        texts.append(prose(i, 20) + f" call +1 {number()} now " + prose(i + 1, 5) + f"id=x{draw.randrange(10**9, 10**10)}z")
    texts += [prose(1, 20) + "call " + number() + " now", prose(1, 30) + " order ax123456789b"]
    rows = {r.doc_id: r for r in find_private_spans(documents(spark, texts)).collect()}
    assert rows[400].n_more == 1 and rows[400].spans.startswith("phone:")
    assert rows[401].n_more == 0 and rows[401].spans == ""


def test_every_document_counts_for_the_model(spark):
    # Numbers stand only in a hundredth of many documents, all in the upper half of the ids by hash.
    docs = spark.range(40_000).selectExpr("id doc_id", "pmod(xxhash64(id), 1 << 20) >= 1 << 19 and id % 50 = 0 chosen").selectExpr(
        "doc_id", "if(chosen, concat('please call +1 (736) 555-', 1000 + doc_id % 8999, ' now'), 'nothing here') text")
    bare = spark.createDataFrame([(50_000, "please call (736) 555-2678 now")], "doc_id long, text string")
    found = find_private_spans(docs.unionAll(bare)).where("doc_id = 50000").first()
    assert (found.n_phone, found.n_more, found.spans) == (0, 1, "phone:12:26")


def test_empty_table(spark):
    assert find_private_spans(documents(spark, [])).count() == 0


def test_a_text_with_tens_of_thousands_of_spans(spark):
    text = " ".join(f"user{i}@mail{i % 7}.org call +49 30 {1000000 + i}" for i in range(10000))
    found = find_private_spans(documents(spark, [text, "x"])).collect()
    want = by_hand(text)
    r = next(r for r in found if r.doc_id == 0)
    assert (r.n_email, r.n_phone) == (10000, 10000)
    assert r.base_sha256 == hashlib.sha256(",".join(sum(want.values(), [])).encode()).hexdigest()
