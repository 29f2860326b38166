import random
import re

from dockflow.llm.url_rules import judge_urls, mine_rules

LISTED = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block")]


def labelled_pages(n=600):
    rng = random.Random(5)
    for i in range(n):
        host, path = rng.choice(["a.example.net", "b.example.net", "c.example.com"]), rng.choice(["en", "shop", "fr"])
        # Made up: shop pages of one host are bad.
        yield f"https://{host}/{path}/{i}?id={i}", host == "b.example.net" and path == "shop"


def test_mined_combination_blocks_only_its_pages(spark):
    rows = [*labelled_pages(), (None, True), ("https://a.example.net/", None)]
    frame = spark.createDataFrame(rows, "url string, bad boolean")
    rules = mine_rules(frame)
    assert rules.count() > 0 and rules.where("confidence < 0.8").isEmpty()
    got = judge_urls(frame.withColumn("host", frame.bad), rules, []).collect()
    assert len(got) == len(rows)
    assert all((r.verdict == "block") == bool(re.search("b.example.net/shop", r.url or "")) for r in got)


def test_listed_rules_hosts_and_paths(spark):
    urls = {
        "https://x.Example.ORG/es/1?a#b": ("x.example.org", "/es/1", "example.org/es/", "block"),
        "http://example.org/en/17": ("example.org", "/en/17", "example.org/en/1", "block"),
        "http://example.org/en/27": ("example.org", "/en/27", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://example.org?x=/es/": ("example.org", "", None, "allow"),
        "ftp://a://b/c\nd": ("a:", "//b/c\nd", None, "allow"),
        "no scheme": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
        "http://example.com#/es/": ("example.com", "", None, "allow"),
    }
    frame = spark.createDataFrame([(u,) for u in urls] * 2, "url string")
    rules = mine_rules(spark.createDataFrame([], "url string, bad boolean"))
    got = judge_urls(frame, rules, LISTED).collect()
    assert len(got) == 2 * len(urls)
    for r in got:
        assert (r.host, r.path, r.rule, r.verdict) == urls[r.url], r


def test_a_long_shared_path_gives_a_handful_of_rules(spark):
    """Twenty segments of one made-up path stand on the same pages: a rule has all of them, not each choice."""
    shared = "/".join("abcdefghijklmnopqrst")
    rows = [(f"https://h{i % 7}.example.com/{shared}/{i}", True) for i in range(60)]
    rows += [(f"https://h{i % 7}.example.com/other/{i}", False) for i in range(60)]
    frame = spark.createDataFrame(rows, "url string, bad boolean").withColumnRenamed("bad", "url_")
    rules = mine_rules(frame, bad_col="url_")
    assert 0 < rules.count() < 20
    assert all({f"path:{c}" for c in "abcdefghijklmnopqrst"} <= set(r.tokens) for r in rules.collect())
    got = judge_urls(frame.withColumn("_blocked", frame.url_), rules, []).collect()
    assert len(got) == 120 and all((r.verdict == "block") == r._blocked for r in got)
    partly = spark.createDataFrame([("https://h1.example.com/a/b/c",)], "url string")
    assert judge_urls(partly, rules, []).first().verdict == "allow"
