"""URL rules against a search through all of them."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from railyard.llm.url_filter import judge_urls

RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block", "b.org": "block"}


def judge(url, rules):
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (m[1], m[2]) if m else ("", "")
    host = re.sub("[A-Z]", lambda x: x[0].lower(), host)
    fitting = []
    for rule in rules:
        name, slash, rest = rule.partition("/")
        if (host == name or host.endswith("." + name)) and path.startswith(slash + rest) and host:
            fitting.append((len(rule), len(name), rule))
    rule = max(fitting)[2] if fitting else None
    return host, path, rule, rules[rule] if rule else "allow"


def test_urls_equal_a_search_through_all_rules(spark, tmp_path):
    rng = random.Random(4)
    urls = [None, "", "no scheme", "http://", "x://com", "http://Example.COM/en/a?b=http://net/es/", "ftp://a.b.org", "http://..com/", "http://ÉCOLE.net/fr/\nx", "a://b.net/es/#c"]
    for _ in range(500):
        host = ".".join(rng.choices(["www", "example", "com", "net", "b", "org", "WWW"], k=rng.randint(1, 4)))
        urls.append(f"http{rng.choice(['', 's'])}://{host}{rng.choice(['', '/', '/en/', '/en', '/es/x', '/fr/', '?q', '#f', '/en/?a#b'])}")
    pages = spark.createDataFrame([(i, u, 7) for i, u in enumerate(urls)], "page_id bigint, url string, rule int")
    rules = spark.createDataFrame([*RULES.items(), (None, "block"), ("com/", "allow")], "rule string, verdict string")
    for row in judge_urls(pages, rules, str(tmp_path)).collect():
        assert tuple(row)[1:] == judge(urls[row.page_id], RULES), urls[row.page_id]


@pytest.mark.parametrize("n", [0, 5000])
def test_lists_of_other_sizes(spark, tmp_path, n):
    rules = spark.range(n).select(F.concat(F.lit("site"), "id", F.lit(".com/")).alias("rule"), F.lit("block").alias("verdict"))
    pages = spark.range(n + 10).select(F.col("id").alias("page_id"), F.concat(F.lit("http://a.site"), "id", F.lit(".com/x")).alias("url"))
    blocked = judge_urls(pages, rules, str(tmp_path)).filter("verdict = 'block'")
    assert blocked.count() == n
    assert judge_urls(pages.limit(0), rules, str(tmp_path)).count() == 0


def test_a_host_of_a_million_labels_is_judged_by_its_last_ones(spark, tmp_path):
    long = "a." * 1_000_000
    pages = spark.createDataFrame([(1, f"http://{long}example.com/en/x"), (2, f"http://{long}www.example.com/en/x")], "page_id int, url string")
    rules = spark.createDataFrame(list(RULES.items()), "rule string, verdict string")
    found = {r.page_id: (r.rule, r.verdict) for r in judge_urls(pages, rules, str(tmp_path)).select("page_id", "rule", "verdict").collect()}
    assert found == {1: ("example.com/en/", "block"), 2: ("www.example.com/en/", "allow")}
