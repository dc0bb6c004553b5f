"""Address rules against plain Python, and the learned filter on addresses it has not seen."""

from __future__ import annotations

import pytest

from regkit.llm.labelled_urls import labelled_urls
from regkit.llm.url_filter import judge_urls, learn_url_filter

RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]
# Made up for the test.
URLS = [
    None,
    "",
    "no address",
    "https://",
    "http://EXAMPLE.Net/en/1?x=/de/",
    "http://example.net/EN/1",
    "http://notexample.com/de/1",
    "https://a.b.example.com/de/#top",
    "https://example.com?next=http://b.org/fr/",
    "https://x.org/fr/\nmore",
    "https://x.net",
    "x://y://z/path?q",
    "https://ørsted.example.com/" + "long/" * 20_000,
]


@pytest.fixture(scope="module")
def model(spark):
    return learn_url_filter(spark)


def parts(url):
    if "://" not in (url or ""):
        return "", ""
    rest = url.split("://", 1)[1]
    end = min([rest.index(c) for c in "?#" if c in rest], default=len(rest))
    whole = rest[:end]
    cut = whole.find("/")
    host, path = (whole, "") if cut < 0 else (whole[:cut], whole[cut:])
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in host), path


def rule_for(host, path):
    fitting = [r for r in RULES if ("." + host).endswith("." + r[1]) and path.startswith(r[2])]
    return max(fitting, key=lambda r: len(r[1] + r[2]), default=None)


def test_parts_and_rules(spark, model):
    rows = [(i, url, "old") for i, url in enumerate([*URLS, URLS[4]])]
    judged = judge_urls(spark.createDataFrame(rows, "page_id int, url string, host string"), model, RULES).collect()
    assert len(judged) == len(rows)
    for row in judged:
        host, path = parts(row.url)
        rule = rule_for(host, path)
        assert (row.host, row.path) == (host, path)
        assert row.rule == (rule and rule[1] + rule[2])
        assert row.verdict == rule[0] if rule else row.verdict in ("allow", "block")
        if not host + path:
            assert row.verdict == "allow"


def test_no_rows(spark, model):
    assert judge_urls(spark.createDataFrame([], "url string"), model).count() == 0


def test_unseen_addresses(spark):
    table = labelled_urls()
    right = 0
    for part in range(4):
        model = learn_url_filter(spark, [row for i, row in enumerate(table) if i % 4 != part])
        unseen = spark.createDataFrame([row for i, row in enumerate(table) if i % 4 == part], "url string, label double")
        right += judge_urls(unseen, model).where("(verdict = 'block') = (label = 1)").count()
    assert right / len(table) >= 0.8


def test_plan_stays_in_the_jvm(spark, model):
    plan = judge_urls(spark.createDataFrame([("http://a.org/",)], "url string"), model, RULES)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
