"""Operators checked against brute-force answers, exact round trips and plan shape."""

from __future__ import annotations

import datetime as dt
import math
import random
import unicodedata
import uuid

from pyspark.sql import functions as F
from pyspark.sql import types as T

from kilang import jobs
from kilang.functions.text import fold
from kilang.operators.aggregate import with_folded_key
from kilang.operators.graph import connected_components
from kilang.plans import deliveries, stats, vehicles, views
from kilang.sources.tables import SCHEMAS
from tests.compare import assert_same_rows


def union_find_groups(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_link = {}
    for node, link in edges:
        find(node)
        by_link.setdefault(link, []).append(node)
    for nodes in by_link.values():
        for other in nodes[1:]:
            a, b = find(nodes[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = {}
    for n in parent:
        members.setdefault(find(n), []).append(n)
    return {n: (min(ms), len(ms)) for ms in members.values() for n in ms}


def test_connected_components_match_union_find(spark):
    rng = random.Random(7)
    edges = [(rng.randint(1, 60), f"V{rng.randint(1, 45)}") for _ in range(90)]
    # A long resale chain: customer i and i+1 share vehicle C<i>.
    edges += [(100 + i, f"C{i}") for i in range(12)] + [(101 + i, f"C{i}") for i in range(12)]
    # The same kind of chain with customers in descending and in shuffled order.
    for first, chain in ((300, list(range(40))[::-1]), (400, rng.sample(range(40), 40))):
        edges += [(first + chain[i + side], f"D{first + i}") for i in range(39) for side in (0, 1)]
    df = spark.createDataFrame(edges, "customer_id long, vin string")
    got = {r["customer_id"]: (r["group_id"], r["group_size"]) for r in connected_components(df, "customer_id", "vin").collect()}
    assert got == union_find_groups(edges)


def test_gap_sessions_match_brute_force(spark):
    rng = random.Random(3)
    start = dt.date(2024, 1, 1)
    rows = []
    for v in range(5):
        for _ in range(12):
            rows.append((f"T{len(rows)}", f"VIN{v}", 1, "M", start + dt.timedelta(days=rng.randint(0, 80)), "PM",
                         dt.datetime(2024, 1, 1)))
    df = spark.createDataFrame(rows, SCHEMAS["after_sales_raw"])
    got = [tuple(r) for r in vehicles.service_gap_sessions(views.after_sales_clean(df)).collect()]
    expected = []
    for v in sorted({r[1] for r in rows}):
        dates = sorted(r[4] for r in rows if r[1] == v)
        visits = [[dates[0]]]
        for d in dates[1:]:
            if (d - visits[-1][-1]).days >= 7:
                visits.append([d])
            else:
                visits[-1].append(d)
        expected += [(v, i + 1, vs[0], vs[-1], len(vs)) for i, vs in enumerate(visits)]
    assert_same_rows(got, expected)


def test_sample_is_reproducible_and_near_one_percent(spark, sf001):
    clean = jobs.Sources(spark, sf001).sales_clean()
    a = stats.bernoulli_sample(clean, 0.01, 11).collect()
    b = stats.bernoulli_sample(clean.repartition(3), 0.01, 11).collect()
    assert sorted(map(tuple, a), key=str) == sorted(map(tuple, b), key=str)
    n = clean.count()
    assert abs(len(a) - 0.01 * n) <= 4 * math.sqrt(n * 0.01 * 0.99)
    assert len({tuple(r) for r in a}) == len(a)


def folded(text):
    """Without case and accents."""
    return "".join(c for c in unicodedata.normalize("NFD", text.casefold()) if not unicodedata.combining(c))


def test_quantiles_within_rank_tolerance(spark, sf001):
    clean = jobs.Sources(spark, sf001).sales_clean()
    got = {r["model"]: r for r in stats.price_quantiles_by_model(clean).collect()}
    amounts = {}
    for r in clean.filter("price_amount > 0 and model is not null").collect():
        amounts.setdefault(folded(r["model"]), []).append(r["price_amount"])
    assert sorted(map(folded, got)) == sorted(amounts)
    for r in got.values():
        values = sorted(amounts[folded(r["model"])])
        assert len(values) == r["n"]
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            target = math.ceil(q * r["n"])
            ranks = [i + 1 for i, v in enumerate(values) if v == r[col]]
            assert any(abs(k - target) <= 0.01 * r["n"] + 1 for k in ranks)


def test_approximate_distinct_vehicles_within_five_percent(spark, sf001):
    clean = jobs.Sources(spark, sf001).after_sales_clean()
    approx = {r[0]: r[1] for r in vehicles.distinct_vehicles_monthly_approx(clean).collect()}
    exact = {
        r[0]: r[1]
        for r in clean.filter("vin is not null and service_date is not null")
        .groupBy(F.date_format("service_date", "yyyy-MM")).agg(F.countDistinct("vin")).collect()
    }
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_redelivered_files(spark):
    drops = spark.createDataFrame(
        [(1, "a.csv", dt.datetime(2026, 1, 1)), (2, "b.csv", dt.datetime(2026, 1, 2)),
         (3, "a.csv", dt.datetime(2026, 1, 3)), (4, "c.csv", dt.datetime(2026, 1, 4)),
         (5, "d.csv", dt.datetime(2026, 1, 5))],
        SCHEMAS["address_drops"],
    )
    lines = [(1, 1, "h"), (1, 2, "x"), (2, 1, "h"), (2, 2, "y"), (3, 1, "h"), (3, 2, "z"),
             (4, 1, "h"), (4, 2, "y"), (5, 1, "h"), (5, 2, "y"), (5, 3, "")]
    got = [tuple(r) for r in deliveries.redelivered_files(drops, spark.createDataFrame(lines, SCHEMAS["address_drop_lines"])).collect()]
    assert_same_rows(got, [(3, "a.csv", 1, True, False), (4, "c.csv", 2, False, True)])


def test_top_one_per_key_is_limited_before_the_shuffle(spark, sf001):
    plan = jobs.sales_clean(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
    report_plan = jobs.sales_report(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in report_plan and "ArrowEval" not in report_plan


def test_filters_reach_the_scan(spark, sf001):
    plan = jobs.address_snapshot_asof(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(ingested_at), LessThanOrEqual(ingested_at" in plan


def test_folded_keys_group_as_the_collation_does(spark):
    texts = ["T1", "t1", "TÉ1", "te1", "Ж1", "ж1", "１2", "12", None, "", "a b", "a\x01b", "AB", "ß", "ss", "x\n", "x"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")

    def groups(df, key):
        return sorted(sorted(map(repr, r[1])) for r in df.groupBy(key).agg(F.collect_list(F.struct("t"))).collect())

    keyed = with_folded_key(rows, "t", "key")
    assert keyed.schema["key"].dataType == T.StringType()
    assert groups(keyed, "key") == groups(rows, fold("t"))
    plain = rows.filter(F.col("t").isin("T1", "t1", "a b"))
    assert groups(with_folded_key(plain, "t", "key"), "key") == groups(plain, fold("t"))
