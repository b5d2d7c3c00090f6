"""URL filter: listed rules first, then the reputation of the host.

A rule names a host and a path prefix.  It fits the host and its subdomains,
and the longest rule that fits decides.  Pages under a rule are the labelled
outcomes: how often a host's pages are blocked.  A page without a rule is judged
by its host's rate, shrunk through beta-binomial priors: the host towards its
registered domain, the domain towards its suffix, the suffix towards all pages.
The prior's strength is estimated from how much the groups of a level differ.
A page is blocked only if the lower bound of its host's rate is above
``BLOCK_ABOVE``, so unknown hosts stay allowed.

A null URL, or one without ``://``, has an empty host and path.  Everything is
DataFrame expressions, joins and grouped sums.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: (host, path prefix, verdict)
RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)
BLOCK_ABOVE = 0.5
DEVIATIONS = 1.64            # one-sided 95 % bound
STRENGTHS = (1.0, 1000.0)    # least and greatest weight of a prior, in pages

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host with A-Z lower-cased, and the path; both empty without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise("")
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*+", 0), _UPPER, _LOWER)
    return host, F.regexp_extract(rest, "^[^/?#]*+([^?#]*+)", 1)


def listed(host: Column, path: Column, rules=RULES) -> tuple[Column, Column]:
    """The longest fitting rule as text, and its verdict; null where none fits."""
    rule = verdict = F.lit(None).cast("string")
    for name, prefix, says in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(prefix)
        rule, verdict = F.when(fits, name + prefix).otherwise(rule), F.when(fits, says).otherwise(verdict)
    return rule, verdict


def prior_strength(groups: DataFrame) -> float:
    """Weight of the prior in pages, from the spread of ``blocked / labelled`` between groups.

    Uses the analysis-of-variance estimate of the intra-class correlation.
    """
    rate = F.col("blocked") / F.col("labelled")
    s = groups.where("labelled > 0").agg(
        F.count("*").alias("groups"), F.sum("labelled").alias("n"), F.sum("blocked").alias("x"),
        F.sum(F.col("labelled") * F.col("labelled").cast("double")).alias("squares"),
        F.sum(F.col("blocked") * rate).alias("between"), F.sum(F.col("blocked") * (1 - rate)).alias("within")).first()
    if s.groups < 2 or s.n <= s.groups:
        return STRENGTHS[0]
    between = max(0.0, s.between - s.x * s.x / s.n) / (s.groups - 1)
    within = s.within / (s.n - s.groups)
    typical = (s.n - s.squares / s.n) / (s.groups - 1)
    alike = (between - within) / (between + (typical - 1) * within) if between > within else 0.0
    return min(max((1 - alike) / alike, STRENGTHS[0]), STRENGTHS[1]) if alike > 0 else STRENGTHS[1]


def host_rates(hosts: DataFrame) -> DataFrame:
    """Shrunk block rate of every host in ``hosts`` (host, labelled, blocked), and its lower bound."""
    parts = F.split("host", r"\.")
    known = hosts.select("host", "labelled", "blocked", F.element_at(parts, -1).alias("suffix"),
                         F.concat_ws(".", F.slice(parts, F.greatest(F.lit(1), F.size(parts) - 1), 2)).alias("domain"))
    counts = (F.sum("labelled").alias("labelled"), F.sum("blocked").alias("blocked"))
    domains = known.groupBy("suffix", "domain").agg(*counts)
    suffixes = domains.groupBy("suffix").agg(*counts)
    overall = suffixes.agg(*counts).first()
    rate = (overall.blocked or 0) / overall.labelled if overall.labelled else 0.0

    def shrunk(strength: float, towards: Column) -> Column:
        return (F.col("blocked") + strength * towards) / (F.col("labelled") + strength)

    suffixes = suffixes.select("suffix", shrunk(prior_strength(suffixes), F.lit(rate)).alias("suffix_rate"))
    domains = domains.join(suffixes, "suffix").select(
        "domain", shrunk(prior_strength(domains), F.col("suffix_rate")).alias("domain_rate"))
    strength = prior_strength(known)
    mean = shrunk(strength, F.col("domain_rate"))
    deviation = F.sqrt(mean * (1 - mean) / (F.col("labelled") + strength + 1))
    return known.join(domains, "domain").select("host", mean.alias("host_rate"),
                                                (mean - DEVIATIONS * deviation).alias("host_bound"))


def judge_urls(pages: DataFrame) -> DataFrame:
    """One verdict for every row of ``pages`` (page_id, url)."""
    host, path = host_and_path(F.col("url"))
    pages = pages.select("page_id", host.alias("host"), path.alias("path"))
    rule, says = listed(F.col("host"), F.col("path"))
    pages = pages.select("*", rule.alias("rule"), says.alias("says"))
    hosts = pages.groupBy("host").agg(F.count("says").alias("labelled"), F.count_if(F.col("says") == "block").alias("blocked"))
    learned = F.when(F.col("host_bound") > BLOCK_ABOVE, "block").otherwise("allow")
    return pages.join(host_rates(hosts), "host", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("says", learned).alias("verdict"), "host_rate", "host_bound")
