"""Address rules and their spread over aliases, on made-up pages."""

import random

from tremorlake.llm.url_filters import declared_targets, judge, rule_table

RULES = {"allow": ["org/", "com/fr/"], "block": ["example.org/es/", "example.org/en/1", "com/de/", "bad.net/"]}


def canonical(url):
    return f'<html><head><link rel="canonical" href="{url}"></head></html>'


def refresh(url):
    return f"<META HTTP-EQUIV='refresh' CONTENT='0; URL={url}'>"


def parts(url):
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1].split("#")[0].split("?")[0]
    host, slash, path = rest.partition("/")
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in host), slash + path


def plain_rule(url):
    """The longest rule that fits, found by trying all."""
    host, path = parts(url)
    fits = [(len(rule), rule, verdict) for verdict, rules in RULES.items() for rule in rules
            if ("." + host).endswith("." + rule.split("/")[0]) and path.startswith(rule[rule.index("/"):])]
    return max(fits)[1:] if fits else (None, None)


def test_rules_equal_those_found_one_by_one(spark):
    rng = random.Random(5)
    hosts = ["example.org", "a.example.org", "EXAMPLE.org", "badexample.org", "x.com", "com", "bad.net", "notbad.net", "org", "z.io:80"]
    paths = ["", "/", "/es/1", "/en/1", "/en/12?q=/es/", "/en/2#/de/", "/de/5", "/fr/", "/FR/", "?x", "#y"]
    urls = [rng.choice(["http://", "https://", "x://a://", "//", ""]) + rng.choice(hosts) + rng.choice(paths) for _ in range(400)]
    pages = spark.createDataFrame([(i, u, None) for i, u in enumerate([*urls, None, "", "://", "http://"])], "page_id long, url string, html string")
    found = {r["page_id"]: r for r in judge(pages, rule_table(spark, **RULES)).collect()}
    for row in pages.collect():
        rule, verdict = plain_rule(row["url"])
        assert (found[row["page_id"]]["host"], found[row["page_id"]]["path"]) == parts(row["url"]), row["url"]
        assert found[row["page_id"]]["rule"] == rule, row["url"]
        assert found[row["page_id"]]["verdict"] == verdict or rule is None


def test_blocks_reach_aliases_but_not_allowed_ones(spark):
    rows = [
        (1, "http://mirror.net/a", canonical("https://bad.net/page")),   # names a blocked page that isn't in the table
        (2, "http://other.io/b", refresh("http://mirror.net/a")),        # two steps away
        (3, "https://www.other.io/b/?utm_source=x#top", None),           # usually redirects to page 2
        (4, "http://free.org/c", canonical("https://bad.net/page")),     # allowed by name
        (5, "http://clean.io/d", canonical("/e")),
        (6, "http://clean.io/e", None),
        (7, "http://later.io/f/g", canonical("h")),
        (8, "http://later.io/f/h", canonical("//bad.net/x&amp;y")),
    ]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    verdicts = {r["page_id"]: r["verdict"] for r in judge(pages, rule_table(spark, **RULES)).collect()}
    assert verdicts == {1: "block", 2: "block", 3: "block", 4: "allow", 5: "allow", 6: "allow", 7: "block", 8: "block"}


def test_many_aliases_of_one_page_and_odd_rows(spark):
    rows = [(i, f"http://copy{i}.io/", canonical("https://bad.net/")) for i in range(500)]
    rows += [(None, None, None), (7, "http://copy7.io/", None), (7, "http://copy7.io/", None), (900, "http://" + "a." * 50_000 + "io/" + "b" * 100_000, "<link>" * 1000)]
    pages = spark.createDataFrame([(*r, "x", "y") for r in rows], "page_id long, url string, html string, verdict string, node string")
    found = judge(pages, rule_table(spark, **RULES)).collect()
    assert len(found) == len(rows)
    assert [r["verdict"] for r in found].count("block") == 502
    assert judge(pages.limit(0), rule_table(spark, **RULES)).count() == 0
    assert {r["verdict"] for r in judge(pages, rule_table(spark)).collect()} == {"allow"}


def test_declared_targets(spark):
    cases = [("http://a.io/x/y?z", '<link href=q rel=canonical>', "http://a.io/x/q"), ("http://a.io", "<link rel='canonical' href='q'>", "http://a.io/q"),
             ("http://a.io/x", "<link rel='stylesheet' href='q'>", None), ("http://a.io/x", "<link rel=canonical href='#q'>", None),
             ("http://a.io/x", '<meta http-equiv="refresh" content="5">', None), (None, canonical("http://b.io/"), "http://b.io/")]
    pages = spark.createDataFrame([(i, *case) for i, case in enumerate(cases)], "id long, url string, html string, expected string")
    assert {r["id"]: r["target"] for r in declared_targets(pages).collect()} == {i: case[2] for i, case in enumerate(cases)}
