"""Address rules against plain-Python matching and counting."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from stowage.llm import url_filters as U


@pytest.mark.parametrize(("url", "host", "path", "rule"), [
    ("http://Shop.NET/x?y#z", "shop.net", "/x", "net/"),
    ("https://a.example.net/en/1", "a.example.net", "/en/1", "example.net/en/"),
    ("https://example.net/en", "example.net", "/en", "net/"),
    ("https://notexample.com/de/", "notexample.com", "/de/", None),
    ("x://example.com/de/?q=://b.net/", "example.com", "/de/", "example.com/de/"),
    ("http://a.org#/fr/", "a.org", "", None),
    ("http://a.net", "a.net", "", None),
    ("a.net/path", "", "", None),
    ("", "", "", None),
    (None, "", "", None)])
def test_listed_rules(spark, url, host, path, rule):
    pages = spark.createDataFrame([(1, url)], "page_id long, url string")
    got_host, got_path = U.host_and_path(F.col("url"))
    row = (pages.select(got_host.alias("host"), got_path.alias("path"))
           .withColumn("listed", U._listed(U.HOST_RULES)).first())
    assert (row.host, row.path, row.listed and row.listed.rule) == (host, path, rule)


def test_mined_rules_equal_counted_ones(spark):
    # Made-up words with verdicts.
    rows = [(["a", "b"], "block")] * 6 + [(["a"], "allow")] * 5 + [(["b", "c"], "block")] * 4 + [(["c"], "allow")] * 3
    rows += [([], "allow"), (["d"], "block"), (["c"], None), (["b"], None)]
    found = U.mine_rules(spark.createDataFrame(rows, "words array<string>, verdict string"), 0.1, 0.6).collect()
    totals, hits = Counter(), Counter()
    for words, verdict in rows:
        for size in range(1, 3):
            for part in combinations(words, size):
                totals[part] += 1
                hits[part, verdict] += 1
    sure = {(part, verdict): n / totals[part] for (part, verdict), n in hits.items()
            if n / totals[part] >= 0.6 and n / len(rows) >= 0.1}
    kept = {key: value for key, value in sure.items()
            if not any(sure.get((tuple(w for w in key[0] if w != gone), key[1]), -1) >= value for gone in key[0])}
    assert {(tuple(r.words), r.verdict): r.confidence for r in found} == pytest.approx(kept)


def test_pages_without_listed_rule_follow_mined_ones(spark):
    rows = [(k, f"http://s{k}.net/{'casino' if k % 2 else 'en'}/{k}") for k in range(40)]
    rows += [(100, "http://new.com/casino/7"), (100, "http://new.com/casino/7"), (None, None), (101, "http://new.com/")]
    rules = [U.HostRule("block", "net", "/casino/"), U.HostRule("allow", "net")]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, verdict string")
    got = U.judge_pages(pages, rules).select("page_id", "rule", "verdict").collect()
    expected = [(k, "net/casino/" if k % 2 else "net/", "block" if k % 2 else "allow") for k in range(40)]
    expected += [(100, None, "block")] * 2 + [(None, None, "allow"), (101, None, "allow")]
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, expected))


def test_no_pages(spark):
    assert U.judge_pages(spark.createDataFrame([], "page_id long, url string")).count() == 0
