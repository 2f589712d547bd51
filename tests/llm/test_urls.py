"""URL verdicts: rules against a plain version, and links on a small made-up web."""

import re

from keyflow.llm.urls import RULES, judge_urls, propagate

SCHEMA = "page_id long, url string, html string, host string, rule string"
URLS = [
    "https://www.Example.org/en/12?x=1", "http://example.org/en/2", "http://example.org/es/", "http://example.org",
    "http://a.com/fr/1#x", "http://a.com/de/1", "http://a.com/DE/1", "http://notorg/x", "http://forg/", "http://org/x",
    "ftp://x.com?u=http://b.org/", None, "", "no scheme/org/", "://com/de/", "http://b.net/p?://c.org/", "http://x.net\n/a/b",
]


def plain_rule(url):
    if url is None or "://" not in url:
        return "", "", None
    rest = url.split("://", 1)[1]
    host = re.split("[/?#]", rest)[0]
    path = re.split("[?#]", rest[len(host) :])[0]
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fitting = [
        rule for _, rule in RULES
        if (host == rule.split("/")[0] or host.endswith("." + rule.split("/")[0])) and path.startswith("/" + rule.split("/", 1)[1])
    ]
    return host, path, max(fitting, key=len, default=None)


def test_rules(spark):
    pages = spark.createDataFrame([(i, u, None, "", "") for i, u in enumerate(URLS)], SCHEMA)
    got = {r.page_id: r for r in judge_urls(pages).collect()}
    assert len(got) == len(URLS)
    for i, url in enumerate(URLS):
        host, path, rule = plain_rule(url)
        assert (got[i].host, got[i].path, got[i].rule) == (host, path, rule), url
        if rule:
            assert got[i].verdict == next(v for v, r in RULES if r == rule)


def test_distrust_flows_to_hosts_that_link_to_blocked_ones(spark):
    def page(i, url, *links):
        return i, url, "".join(f'<p><a class="x" href="{link}">y</a>' for link in links), "", ""

    pages = spark.createDataFrame(
        [
            page(1, "http://shop.com/de/1"),
            page(2, "http://good.org/", "https://friend.net/a", "/own", "//friend.net/b"),
            page(3, "http://farm.net/1", "http://shop.com/x", "http://shop.com/y"),
            page(4, "http://friend.net/1", "mailto:someone"),
            page(5, "http://feeder.net/", "http://farm.net/"),
            page(6, "http://alone.net/"),
        ],
        SCHEMA,
    )
    verdicts = {r.host: r.verdict for r in judge_urls(pages).collect()}
    assert verdicts == {
        "shop.com": "block", "good.org": "allow", "farm.net": "block", "friend.net": "allow", "feeder.net": "block", "alone.net": "allow",
    }


def test_no_pages(spark):
    assert judge_urls(spark.createDataFrame([], SCHEMA)).collect() == []


def test_distrust_reaches_the_end_of_a_long_chain(spark):
    links = spark.createDataFrame([(f"h{i}", f"h{i + 1}", 1) for i in range(30)], "source string, target string, links long")
    seeds = spark.createDataFrame([("h30", 0.0, 1.0)], "host string, trust double, distrust double")
    ranks = {r.host: (r.trust, r.distrust) for r in propagate(links, seeds).collect()}
    assert ranks.keys() == {f"h{i}" for i in range(31)}
    assert all(trust == 0 and distrust > 0 for trust, distrust in ranks.values())
