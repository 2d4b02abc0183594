"""Graph jobs against brute force, and the estimate-based jobs against their
stated error bounds."""

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from emporium.operators.graph import connected_components, join_frequent
from emporium.plans import lifecycle


def _find(parent, x):
    while parent[x] != x:
        parent[x] = parent[parent[x]]
        x = parent[x]
    return x


def test_components_with_a_hub_and_a_chain(spark):
    """A node with a thousand neighbours, a long chain, a lone node and a link to itself."""
    hub = [(5000, k) for k in range(1000)]
    chain = [(k + 1, k) for k in range(10_000, 10_200)]
    nodes = spark.createDataFrame([(k,) for k in {x for e in hub + chain for x in e} | {77_777, 88_888}], "node long")
    edges = spark.createDataFrame([*hub, *chain, (88_888, 88_888)], "src long, dst long")
    got = {r.node: r.component for r in connected_components(nodes, edges).collect()}
    assert got == {n: 0 if n <= 5000 else 10_000 if n <= 10_200 else n for n in got}
    assert len(got) == nodes.count()


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize(("small", "most"), [(0, 1), (0, 1000), (4, 1)])
def test_join_on_frequent_keys_equals_a_plain_join(spark, how, small, most):
    rows = spark.range(300).selectExpr("id", "CASE WHEN id < 200 THEN 1 ELSE id % 7 END AS key")
    table = spark.createDataFrame([(1, "a"), (2, "b"), (5, "c"), (9, "d")], "key long, value string")
    got, want = (sorted(df.select("id", "key", "value").collect(), key=repr) for df in (join_frequent(rows, table, "key", how, small, most), rows.join(table, "key", how)))
    assert got == want


def test_delivery_quantile_ranks(spark, sf001):
    d = lifecycle._delivered_with_times(spark, sf001)
    from emporium.functions.expressions import utc_date, whole_seconds_between

    day = utc_date("delivered_at")
    week = F.date_sub(day, F.pmod(F.dayofweek(day) + 5, 7).cast("int"))
    times = defaultdict(list)
    for r in d.select(week.alias("w"), whole_seconds_between("created_at", "delivered_at").alias("t")).collect():
        times[r.w].append(r.t)
    for r in lifecycle.approx_delivery_time_quantiles(spark, sf001).collect():
        ts = sorted(times[r.week])
        n = len(ts)
        assert r.deliveries == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, t in enumerate(ts) if t == v]
            tol = max(1, 0.01 * n)
            assert any(abs(k - q * n) <= tol for k in ranks)


def test_lower_quantile_matches_sorting(spark):
    import random

    from emporium.operators.quantiles import lower_quantile

    rnd = random.Random(5)
    data = [("hot", rnd.randint(0, 20000)) for _ in range(3000)] + [("a", 7), ("b", 1), ("b", 5), ("c", None)]
    df = spark.createDataFrame(data, "k string, s long")
    for q in (0.5, 0.9, 0.01):
        got = {r.k: r.m for r in lower_quantile(df, ["k"], "s", q, "m", width=600).collect()}
        want = {}
        for k in {d[0] for d in data}:
            vals = sorted(v for kk, v in data if kk == k and v is not None)
            if vals:
                want[k] = vals[max(1, math.ceil(q * len(vals))) - 1]
        assert got == want


def test_courier_medians(spark, sf001):
    d = lifecycle._delivered_with_times(spark, sf001)
    out = {r.courier: (r.delivered, r.median_deliver_s) for r in lifecycle.courier_performance(spark, sf001).collect()}
    from emporium.functions.expressions import whole_seconds_between

    times = defaultdict(list)
    for r in d.select(F.lower(F.regexp_replace("courier_address", "^0x", "")).alias("c"),
                      whole_seconds_between("picked_at", "delivered_at").alias("t")).collect():
        times[r.c].append(r.t)
    for c, ts in times.items():
        ts.sort()
        assert out[c] == (len(ts), ts[math.ceil(len(ts) / 2) - 1])
