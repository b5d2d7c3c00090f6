"""URL verdicts: rules by hand, and the shrunk host rates."""

from hirespark.llm.host_reputation import judge_urls


def judged(spark, urls):
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    return {r.page_id: r for r in judge_urls(pages).collect()}


def test_longest_rule_wins_on_host_and_subdomains(spark):
    cases = [
        ("http://a.ORG/x", "a.org", "/x", "org/", "allow"),
        ("https://example.org/es/1?q=/", "example.org", "/es/1", "example.org/es/", "block"),
        ("https://m.example.org/en/12#t", "m.example.org", "/en/12", "example.org/en/1", "block"),
        ("https://m.example.org/en/2", "m.example.org", "/en/2", "org/", "allow"),
        ("https://notexample.org/es/1", "notexample.org", "/es/1", "org/", "allow"),
        ("http://x.com/fr/1", "x.com", "/fr/1", "com/fr/", "allow"),
        ("http://x.com/de/1://y", "x.com", "/de/1://y", "com/de/", "block"),
        ("http://a.org", "a.org", "", None, "allow"),
        ("no scheme", "", "", None, "allow"), (None, "", "", None, "allow"), ("://", "", "", None, "allow"),
        ("http://É.Org?x", "É.org", "", None, "allow"),
    ]
    rows = judged(spark, [c[0] for c in cases])
    for i, case in enumerate(cases):
        assert (rows[i].host, rows[i].path, rows[i].rule, rows[i].verdict) == case[1:], case


def test_hosts_with_a_blocked_record_are_blocked(spark):
    bad = [f"http://bad.example.com/de/{i}" for i in range(60)]
    good = [f"http://good.sample.com/fr/{i}" for i in range(60)]
    rows = judged(spark, bad + good + ["http://bad.example.com/en/1", "http://good.sample.com/en/1", "http://new.net/a"])
    assert [rows[i].verdict for i in (120, 121, 122)] == ["block", "allow", "allow"]


def test_empty_table(spark):
    assert judged(spark, []) == {}
