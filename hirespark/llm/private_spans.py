"""Personal data in texts: fixed formats, and look-alikes that a boosted-tree model accepts.

E-mail addresses, IP addresses, payment cards and international phone numbers
are found by format and always reported.  Two further generators propose
everything that resembles a phone number or an address, such as a number
without its country code or ``name (at) host (dot) org``.  Gradient-boosted
trees score the proposals by their format and by the characters around them.
The trees learn from the proposals of all documents, of which those that
overlap a fixed format are the positive ones; what makes those formats fixed
(the country code, the plain ``@``) is hidden from the features.  The threshold
is the lowest score at which the proposals of a quarter of the documents, which
the trees do not learn from, reach ``PRECISION``.  Proposals with equal features
are counted and then handled as one, so learning takes little more than the count.

Everything runs as DataFrame expressions, and the trees become one expression.
Null and empty texts hold no personal data, and repeated rows and missing ids
each get a row of their own.  Offsets are in code points.  Spans are handled in
runs of ``RUN``, so a text with tens of thousands of them takes seconds.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirespark.session import materialize

#: Kind: a test that only texts with such a span can pass, the pattern, and the condition on a match ``s.body``.
#: A match starts where the last one ended or at the start of a run, so each run is tried once.
FORMATS = {
    "email": (
        "contains(text, '@')",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "true"),
    "ip": (
        r"text rlike r'[0-9]\.[0-9]++\.[0-9]++\.[0-9]'",
        r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        "forall(split(s.body, '[.]'), p -> length(ltrim('0', p)) <= 3 and coalesce(try_cast(p as int), 0) <= 255)"),
    "card": (
        r"text rlike r'[0-9](?:[\x20-]?[0-9]){15}'",
        r"[0-9]++(?:[\x20-][0-9]++)*+",
        """length(regexp_replace(s.body, '[^0-9]', '')) between 16 and 19 and aggregate(
               transform(reverse(split(regexp_replace(s.body, '[^0-9]', ''), '')), (d, i) ->
                         if(i % 2 = 0, int(d), 2 * int(d) - if(d > '4', 9, 0))), 0, (a, b) -> a + b) % 10 = 0"""),
    "phone": (
        "contains(text, '+')",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        "length(regexp_replace(s.body, '[^0-9]', '')) between 8 and 15"),
}

#: Kind of a proposal ``s``, a test that a text can hold any, and their pattern; a proposal without a kind is none.
GENERATORS = (
    (f"case when {FORMATS['card'][2]} then 'card' when {FORMATS['phone'][2]} then 'phone' end",
     r"text rlike r'[0-9][0-9().\x20-]{6}'", r"(?:\+|(?<![0-9]))\(?[0-9][0-9().\x20-]{6,30}(?<=[0-9])(?![0-9])"),
    ("'email'", r"text rlike r'(?i)[\[(]at[\])]|@'",
              r"(?i)(?<![a-z0-9._%+-])[a-z0-9._%+-]++\x20?(?:@|[\[(]at[\])])\x20?[a-z0-9-]++(?:\x20?(?:\.|[\[(]dot[\])])\x20?[a-z0-9-]++)++"),
)

#: What the trees see of a proposal ``s``: its format without a country code, and its surroundings.
FEATURES = (
    "length(s.core)",
    "length(regexp_replace(s.core, '[^0-9]', ''))",
    "size(split(s.core, '[^0-9A-Za-z]+'))",
    "length(regexp_extract(s.core, '[0-9]+$', 0))",
    "int(s.core like '%(%')",
    "int(s.core like '%.%')",
    "int(s.core like '%-%')",
    "int(s.before rlike '[A-Za-z0-9_=\"/-]$')",
    "int(s.after rlike '^[A-Za-z0-9_\"/-]')",
    "int(lower(s.before) rlike 'tel|phone|call|fax|mobile|mail|contact|write')",
    "int(s.kind = 'email')",
)
TREES, TREE_DEPTH = 8, 3
PRECISION = 0.995
NEAR = 24    # characters before and after a proposal, as far as the next one
RUN = 64     # spans whose places are found together


def let(name: str, value: str, body: str) -> str:
    """SQL for ``body`` in which ``name`` stands for ``value``, worked out once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def runs(spans: str) -> str:
    """SQL that cuts an array into arrays of up to ``RUN`` elements; at least one, perhaps empty."""
    return f"transform(sequence(0, greatest(size({spans}) - 1, 0) div {RUN}), r -> slice({spans}, r * {RUN} + 1, {RUN}))"


def matches(test: str, pattern: str) -> str:
    """SQL for all matches of ``pattern`` in ``text`` as an array of (start, body, before, after).

    The texts between the matches give their places: first within a run of
    matches, then for whole runs.
    """
    kind = "array<struct<start: int, body: string, before: string, after: string>>"
    pieces = f"""transform(regexp_extract_all(text, r'{pattern}', 0), (body, i) -> named_struct('gap', length(gaps[i]),
        'body', body, 'before', right(gaps[i], {NEAR}), 'after', left(gaps[i + 1], {NEAR})))"""
    placed = f"""transform({runs('pieces')}, run -> aggregate(run, named_struct('at', 0, 'found', cast(array() as {kind})),
        (done, x) -> named_struct('at', done.at + x.gap + length(x.body), 'found', concat(done.found, array(named_struct(
            'start', done.at + x.gap, 'body', x.body, 'before', x.before, 'after', x.after))))))"""
    starts = "aggregate(placed, array(0), (s, run) -> array_append(s, element_at(s, -1) + run.at))"
    moved = """flatten(transform(placed, (run, i) -> transform(run.found, s -> named_struct(
        'start', starts[i] + s.start, 'body', s.body, 'before', s.before, 'after', s.after))))"""
    found = let("gaps", f"split(text, r'{pattern}', -1)",
                let("pieces", pieces, let("placed", placed, let("starts", starts, moved))))
    return f"if({test}, {found}, cast(array() as {kind}))"


def with_formats(docs: DataFrame) -> DataFrame:
    """doc_id, text and one array of valid spans (start, body) for each fixed format."""
    docs = docs.selectExpr("cast(doc_id as long) doc_id", "coalesce(text, '') text")
    return docs.select("*", *(
        F.expr(f"transform(filter({matches(test, pattern)}, s -> {valid}), s -> named_struct('start', s.start, 'body', s.body))")
        .alias(kind) for kind, (test, pattern, valid) in FORMATS.items()))


def with_proposals(found: DataFrame) -> DataFrame:
    """Add the proposals of all generators, each with its kind, surroundings and whether it meets a fixed format.

    A run of proposals is compared only with the runs of fixed spans that lie in its part of the text.
    """
    proposals = [f"""transform({matches(test, pattern)}, s -> named_struct('kind', {kind}, 'start', s.start, 'body', s.body,
        'core', regexp_replace(s.body, '^[+][0-9]{{1,3}}[ ]?', ''), 'before', s.before, 'after', s.after))"""
                 for kind, test, pattern in GENERATORS]

    def spread(spans: str) -> str:
        return f"""transform({runs(spans)}, run -> named_struct('spans', run, 'low', array_min(transform(run, s -> s.start)),
            'high', array_max(transform(run, s -> s.start + length(s.body)))))"""

    judged = """flatten(transform(proposed, p -> transform(array(flatten(transform(
        filter(fixed, f -> f.low < p.high and p.low < f.high), f -> f.spans))), near -> transform(p.spans, s -> named_struct(
            'kind', s.kind, 'start', s.start, 'body', s.body, 'core', s.core, 'before', s.before, 'after', s.after,
            'fixed', exists(near, f -> f.start < s.start + length(s.body) and s.start < f.start + length(f.body)))))[0]))"""
    return found.withColumn("proposals", F.expr(
        let("spans", f"filter(concat({', '.join(proposals)}), s -> s.kind is not null)",
            let("formats", "concat(email, ip, card, phone)",
                let("proposed", spread("spans"), let("fixed", spread("formats"), judged))))))


def tree_expression(model, features: Sequence[str]) -> str:
    """The boosted trees as one SQL expression over ``features``, given as SQL in the order of ``FEATURES``."""

    def node(lines) -> str:
        line = next(lines).strip()
        if line.startswith("Predict"):
            return line.split()[1] + "D"
        feature, limit = re.match(r"If \(feature (\d+) <= (\S+)\)", line).groups()
        low = node(lines)
        next(lines)
        return f"if({features[int(feature)]} <= {limit}D, {low}, {node(lines)})"

    trees = re.split(r"\n\s*Tree \d+ \(weight [^)]*\):\n", model.toDebugString)[1:]
    return " + ".join(f"{w}D * {node(iter(t.splitlines()))}" for w, t in zip(model.treeWeights, trees))


def fit_filter(proposals: DataFrame) -> str:
    """SQL condition on a proposal ``s``, learnt from all rows (s, held_out)."""
    names = [f"f{i}" for i in range(len(FEATURES))]
    rows = proposals.select("held_out", F.col("s.fixed").cast("double").alias("label"),
                            *(F.expr(f"double({f})").alias(n) for f, n in zip(FEATURES, names)))
    rows = materialize(rows.groupBy(rows.columns).agg(F.count("*").cast("double").alias("n")), "private-proposals")
    train = rows.where("not held_out")
    if len(train.select("label").distinct().take(2)) < 2:
        return "false"
    model = GBTClassifier(maxIter=TREES, maxDepth=TREE_DEPTH, seed=1, weightCol="n").fit(
        VectorAssembler(inputCols=names, outputCol="features").transform(train))
    score = tree_expression(model, names)
    right = total = 0
    threshold = None
    by_score = rows.where("held_out").groupBy(F.expr(score).alias("score")).agg(F.sum(F.expr("label * n")).alias("right"), F.sum("n").alias("n"))
    for r in sorted(by_score.collect(), key=lambda r: -r.score):  # at most one row for each combination of leaves
        right, total = right + r.right, total + r.n
        if right >= PRECISION * total:
            threshold = r.score
    return "false" if threshold is None else f"{tree_expression(model, FEATURES)} >= {threshold - 1e-9}D"


def find_private_spans(docs: DataFrame) -> DataFrame:
    """Personal data of every text in ``docs`` (doc_id, text): counts and digest of the fixed formats, and all spans."""
    # An outer explode, as Spark would work out the proposals of a plain one twice.
    proposals = with_proposals(with_formats(docs)).select(
        F.explode_outer("proposals").alias("s"), (F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(4)) == 0).alias("held_out"))
    accepted = fit_filter(proposals.where("s is not null"))

    found = with_proposals(with_formats(docs)).withColumn("more", F.expr(f"filter(proposals, s -> not s.fixed and {accepted})"))

    def written(kind: str, spans: str) -> str:
        return f"transform({spans}, s -> concat('{kind}:', s.start, ':', s.start + length(s.body)))"

    def all_of(kind: str) -> str:
        more = f"transform(filter(more, s -> s.kind = '{kind}'), s -> named_struct('start', s.start, 'body', s.body))"
        return f"array_sort(concat({kind}, {more}))"

    base = ", ".join(written(k, k) for k in FORMATS)
    everything = ", ".join(written(k, all_of(k)) for k in FORMATS)
    return found.selectExpr("doc_id", *(f"bigint(size({k})) n_{k}" for k in FORMATS),
                            f"sha2(array_join(concat({base}), ','), 256) base_sha256",
                            f"array_join(concat({everything}), ',') spans", "bigint(size(more)) n_more")
