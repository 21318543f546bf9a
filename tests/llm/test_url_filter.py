import re

import pytest

from dialcast.llm.url_filter import judge_pages, propagate

RULES = {"org/": "allow", "example.org/es/": "block", "com/de/": "block", "net/ok": "allow"}
URLS = [
    None,
    "",
    "example.org/es/1",
    "https://EXAMPLE.org/es/1?x=/de/",
    "https://a.example.org/es",
    "https://notexample.org/es/1",
    "http://x.com/de/9#top",
    "http://x.com/fr/9",
    "http://x.com?u=http://y.org/",
    "a://b://c/d\n/e?f",
    "https://org/",
]


def expected(url):
    match = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (match[1].lower(), match[2]) if match else ("", "")
    fits = [r for r in RULES if (host == r.split("/")[0] or host.endswith("." + r.split("/")[0])) and path.startswith(r[r.index("/") :])]
    return host, path, max(fits, key=len, default=None)


def pages(spark, rows):
    return spark.createDataFrame(rows, "page_id long, url string, html string, host string, rank double")


def test_rules_match_a_plain_search(spark):
    rows = judge_pages(pages(spark, [(i, url, None, "h", 1.0) for i, url in enumerate(URLS)]), RULES).collect()
    assert len(rows) == len(URLS)
    for row in rows:
        host, path, rule = expected(URLS[row.page_id])
        assert (row.host, row.path, row.rule) == (host, path, rule)
        if rule:
            assert row.verdict == RULES[rule]


def test_trust_follows_links_and_distrust_goes_against_them(spark):
    link = '<a class=x HREF="{}">'.format
    rows = [
        (1, "http://good.org/", link("https://Friend.net/a") + link("/own") + link("//cdn.net/x"), None, None),
        (2, "http://bad.com/de/", link("http://victim.net/"), None, None),
        (3, "http://farm.net/", link("http://bad.com/fr/"), None, None),
        (4, "http://friend.net/", "", None, None),
        (5, "http://victim.net/", None, None, None),
        (6, "http://bad.com/fr/", "", None, None),
        (7, "http://far.net/", link("http://farm.net"), None, None),
    ]
    verdicts = {r.page_id: r.verdict for r in judge_pages(pages(spark, rows * 2), RULES).collect()}
    assert verdicts == {1: "allow", 2: "block", 3: "block", 4: "allow", 5: "allow", 6: "block", 7: "block"}


def test_ranks_match_a_dense_computation(spark):
    links = [("a", "b"), ("a", "c"), ("b", "c"), ("c", "a"), ("d", "a")]
    seeds = {"a": (3, 0), "c": (1, 1)}
    found = propagate(
        spark.createDataFrame(links, "source string, target string"),
        spark.createDataFrame([(h, *n) for h, n in seeds.items()], "host string, allowed long, blocked long"),
        steps=6,
    )
    found = {r.host: (r.trust, r.distrust) for r in found.collect()}
    for side, edges in ((0, links), (1, [(b, a) for a, b in links])):
        total = sum(map(sum, seeds.values()))
        start = {h: seeds.get(h, (0, 0))[side] / total for h in "abcd"}
        rank = dict(start)
        for _ in range(6):
            after = {h: 0.15 * start[h] for h in "abcd"}
            for source, target in edges:
                after[target] += 0.85 * rank[source] / sum(s == source for s, _ in edges)
            rank = after
        for host in "abcd":
            assert found.get(host, (0.0, 0.0))[side] == pytest.approx(rank[host], abs=1e-12)


def test_other_hosts_do_not_move_a_hosts_threshold(spark):
    mixed = [(i, f"http://a.org/{i}", None, None, None) for i in range(3)] + [(3, "http://a.org/bad/", None, None, None)]
    mixed.append((4, "http://a.org", None, None, None))
    rules = {"a.org/bad": "block", "b.com/": "allow", **{f"a.org/{i}": "allow" for i in range(3)}}
    for others in (0, 40):
        rows = mixed + [(10 + i, "http://b.com/", None, None, None) for i in range(others)]
        assert {r.page_id: r.verdict for r in judge_pages(pages(spark, rows), rules).collect()}[4] == "allow"


def test_no_pages(spark):
    assert judge_pages(pages(spark, []), RULES).collect() == []
