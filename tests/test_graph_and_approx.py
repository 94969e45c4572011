"""Identity groups against union-find; approximate reports against exact counts."""

import math

from pyspark.sql import functions as F

from retailstar.operators.graph import connected_components, star_edges
from retailstar.plans import jobs


def union_find_groups(pairs, ids):
    parent = {i: i for i in ids}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for i in ids:
        groups.setdefault(find(i), []).append(i)
    return {i: (min(g), len(g)) for g in groups.values() for i in g}


def test_components_of_a_long_chain(spark):
    n = 200
    edges = spark.createDataFrame([(i, i + 1) for i in range(n - 1)] + [(1000, 1001)], "src long, dst long")
    vertices = spark.createDataFrame([(i,) for i in range(n)] + [(1000,), (1001,), (5000,)], "id long")
    got = {r.id: r.component for r in connected_components(vertices, edges).collect()}
    assert all(got[i] == 0 for i in range(n))
    assert got[1001] == 1000 and got[5000] == 5000


def test_star_edges_avoid_pairs(spark):
    m = spark.createDataFrame([("x", i) for i in range(50)] + [("y", 7), ("y", 99)], "item string, member long")
    assert star_edges(m).count() == 49 + 1


def test_identity_groups_match_union_find(spark, small_dir):
    got = {r.customer_id: (r.group_id, r.group_size) for r in jobs.customer_identity_groups(spark, small_dir).collect()}
    from retailstar.functions.parse import parse_integer
    from retailstar.functions.text import apply_null_tokens, normalize_email, normalize_phone

    rows = spark.read.parquet(f"{small_dir}/shop_customers.parquet").select(
        parse_integer(apply_null_tokens("customer_id")).alias("id"),
        normalize_email(apply_null_tokens("email")).alias("e"),
        normalize_phone(apply_null_tokens("phone")).alias("p")).where("id IS NOT NULL").collect()
    ids = {r.id for r in rows}
    by_key = {}
    for r in rows:
        if r.e:
            by_key.setdefault(("e", r.e), []).append(r.id)
        if r.p is not None and r.p != "UNKNOWN":
            by_key.setdefault(("p", r.p), []).append(r.id)
    pairs = [(members[0], m) for members in by_key.values() for m in members[1:]]
    assert got == union_find_groups(pairs, ids)


def test_approx_daily_active_within_five_percent(spark, small_dir):
    approx = {r.date_id: r.active_customers for r in jobs.approx_daily_active_customers(spark, small_dir).collect()}
    exact = {r.date_id: r.n for r in jobs.fact_events(spark, small_dir).groupBy("date_id").agg(
        F.count_distinct("customer_id").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_approx_quantiles_within_rank_bound(spark, small_dir):
    totals = {}
    for r in jobs.fact_orders(spark, small_dir).where("total_amount IS NOT NULL").collect():
        totals.setdefault((r.date_id.year, r.date_id.month), []).append(float(r.total_amount))
    for r in jobs.approx_order_total_quantiles(spark, small_dir).collect():
        values = sorted(totals[(r.year, r.month)])
        assert r.orders == len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * len(values))
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * len(values))


def test_top_viewed_products(spark, small_dir):
    got = jobs.approx_top_viewed_products(spark, small_dir, k=5).collect()
    exact = (jobs.fact_events(spark, small_dir).where(F.lower("event_type") == "view")
             .where("product_id IS NOT NULL").groupBy("product_id").count().collect())
    counts = {r.product_id: r["count"] for r in exact}
    kth = sorted(counts.values(), reverse=True)[4]
    assert len(got) == 5
    for r in got:
        assert r.views == counts[r.product_id] and r.views >= 0.98 * kth
