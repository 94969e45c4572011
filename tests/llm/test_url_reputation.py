"""Rules and host reputations on made-up addresses."""

import pytest

from retailstar.operators.frequent_keys import join_totals
from retailstar.llm.url_reputation import Rule, host_and_path, host_reputation, judge, outcomes_by_text

RULES = [Rule("allow", "com", "/"), Rule("block", "shop.com", "/en/"), Rule("allow", "www.shop.com", "/en/")]
OUTCOMES = "host string, pages long, judged long, bad long"


def test_host_and_path(spark):
    urls = ["HTTP://A.Org:80/x/y?z://q#f", "b.org/x", None, "x://h#a/b", "x://h?q", "a://b://c/d", "ftp://Ä.org/É"]
    host, path = host_and_path()
    got = spark.createDataFrame([(u,) for u in urls], "url string").select(host, path).collect()
    assert [tuple(r) for r in got] == [
        ("a.org:80", "/x/y"), ("", ""), ("", ""), ("h", ""), ("h", ""), ("b:", "//c/d"), ("Ä.org", "/É")]


def test_longest_rule_decides_and_hosts_inherit(spark):
    # Spam sites under bad.org are clear; good.org is clean; elsewhere a third of the pages are bad.
    outcomes = spark.createDataFrame(
        [("a.bad.org", 90, 80, 80), ("b.bad.org", 50, 40, 40), ("new.bad.org", 3, 0, 0), ("one.good.org", 2, 1, 1),
         ("www.good.org", 500, 400, 4), ("x.net", 40, 30, 10), ("", 9, 9, 9)], OUTCOMES)
    pages = spark.createDataFrame(
        [(1, "http://www.shop.com/en/1", "x"), (2, "http://m.shop.com/en/1", "x"), (3, "http://m.shop.com/de/1", "x"),
         (4, "http://new.bad.org/", "x"), (5, "http://one.good.org/", "x"), (6, None, "x"), (6, None, "x"),
         (7, "http://unseen.org/", "x"), (8, "http://myshop.com/en/", "x")], "page_id long, url string, Host string")
    got = judge(pages, outcomes, RULES)
    assert got.columns == ["page_id", "url", "host", "path", "rule", "verdict", "surely_bad"]
    assert sorted((r.page_id, r.rule, r.verdict) for r in got.collect()) == [
        (1, "www.shop.com/en/", "allow"), (2, "shop.com/en/", "block"), (3, "com/", "allow"), (4, None, "block"),
        (5, None, "allow"), (6, None, "allow"), (6, None, "allow"), (7, None, "allow"), (8, "com/", "allow")]
    assert judge(pages.limit(0), outcomes.limit(0), RULES).count() == 0


def test_little_evidence_is_shrunk_most(spark):
    rows = [(f"h{i}.org", 100, 100, 90 if i % 2 else 5) for i in range(20)] + [("few.org", 2, 2, 2), ("many.org", 200, 200, 200)]
    share = {r.host: r for r in host_reputation(spark.createDataFrame(rows, OUTCOMES)).collect()}
    assert 0.5 < share["few.org"].bad_share < 0.95 < share["many.org"].bad_share
    doubt = {host: r.bad_share - r.surely_bad for host, r in share.items()}
    assert doubt["few.org"] > 10 * doubt["many.org"] and share["many.org"].surely_bad > 0.95


def test_pages_are_judged_by_the_texts_they_show(spark):
    docs = spark.createDataFrame([(1, "Fish & chips\nfor two"), (2, "Plain text"), (3, None), (None, "Plain text"), (4, "")],
                                 "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0, None), (2, 1, 0), (3, 0, 1), (4, 0, 1), (None, 0, 1), (2, None, None)],
                                   "doc_id long, quality int, toxic int")
    page = "<html><h1>x</h1><article><h1>Fish</h1><p>{}</p></article><footer>f</footer></html>"
    pages = spark.createDataFrame(
        [("http://a.org/1", page.format("Fish &amp; chips<br>for two")), ("http://a.org/1", page.format("Plain <b>text</b>")),
         ("http://a.org/2", page.format("Unknown")), ("http://b.org", None), (None, page.format("Plain text"))],
        "url string, html string")
    got = {tuple(r) for r in outcomes_by_text(pages, docs, labels).collect()}
    assert got == {("a.org", 3, 2, 1), ("b.org", 1, 0, 0), ("", 1, 1, 0)}


@pytest.mark.parametrize("most", [1, 3, 100])
def test_common_and_rare_keys_join_alike(spark, most):
    rows = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3), (None, 4), ("none", 5)], "k string, row int")
    totals = spark.createDataFrame([("a", 2, 20), ("b", 1, 10), (None, 1, 5)], "k string, n long, total long")
    got = {tuple(r) for r in join_totals(rows, totals, "k", "n", most).select("k", "row", "total").collect()}
    assert got == {("a", 1, 20), ("a", 2, 20), ("b", 3, 10), (None, 4, 5), ("none", 5, None)}
