import itertools

from catchlake.llm import url_filter

URLS = [None, "", "no scheme", "http://", "HTTP://WWW.Example.COM/en/x?y#z", "http://example.com/en/", "http://example.com/en",
        "http://a.b.example.com/en/1", "http://notexample.com/en/1", "ftp://x.net/es/a://b.com/", "http://net/fr/", "http://com",
        "http://é.com/\n/en/", "http://example.org/en/?u=http://example.com/en/"]
RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block"),
         ("net", "/fr/", "block"), ("example.com", "/", "block"), ("example.com", "/en/", "allow"), ("com", "", "block")]


def slow_verdict(url):
    rest = url.partition("://")[2] if url else ""
    host = "".join(itertools.takewhile(lambda c: c not in "/?#", rest))
    path = "".join(itertools.takewhile(lambda c: c not in "?#", rest[len(host):]))
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fits = [(len(h + p), len(h), h + p, v) for h, p, v in RULES if ("." + host).endswith("." + h) and path.startswith(p)]
    best = max(fits, key=lambda f: (f[:2], f[3] == "allow"), default=None)
    return host, path, best and best[2], best[3] if best else "allow"


def test_verdicts_match_a_scan_of_all_rules(spark):
    rows = [(i, url) for i, url in enumerate(URLS * 30)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string").repartition(4)
    found = url_filter.judge_urls(pages, spark.createDataFrame(RULES, "host string, path string, verdict string")).collect()
    assert {(r.page_id, r.host, r.path, r.rule, r.verdict) for r in found} == {(i, *slow_verdict(url)) for i, url in rows}
    assert len(found) == len(rows)


def test_no_pages_and_no_rules(spark):
    rules = spark.createDataFrame([], "host string, path string, verdict string")
    pages = spark.createDataFrame([(1, "http://a.b/")], "page_id bigint, url string")
    assert [r.verdict for r in url_filter.judge_urls(pages, rules).collect()] == ["allow"]
    assert url_filter.judge_urls(pages.limit(0), rules).count() == 0
