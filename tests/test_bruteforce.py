"""Graph loops, sketches, sampling and models checked against direct computation."""

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from parcelflow.operators.graph import connected_components, pagerank
from parcelflow.plans import estimates
from parcelflow.plans.models import StarSchema
from parcelflow.sources.tables import shared_work_root

# A made-up location graph: two components, a self-loop, a dangling sink and an isolated node.
EDGES = [("A", "B", 3.0), ("B", "C", 1.0), ("C", "A", 2.0), ("C", "C", 1.0), ("A", "D", 1.0),
         ("X", "Y", 5.0), ("Y", "Z", 1.0)]
NODES = ["A", "B", "C", "D", "X", "Y", "Z", "Q"]


def test_connected_components_small_graph(spark):
    shared_work_root(spark)
    v = spark.createDataFrame([(n,) for n in NODES], "id string")
    e = spark.createDataFrame([(a, b) for a, b, _ in EDGES], "src string, dst string")
    got = {r.id: r.component for r in connected_components(v, e).collect()}
    assert got == {"A": "A", "B": "A", "C": "A", "D": "A", "X": "X", "Y": "X", "Z": "X", "Q": "Q"}


def _pagerank_reference(edges, d=0.85, rounds=500):
    nodes = sorted({a for a, _, _ in edges} | {b for _, b, _ in edges})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    out = defaultdict(float)
    for a, _, w in edges:
        out[a] += w
    r = np.full(n, 1.0 / n)
    for _ in range(rounds):
        new = np.full(n, (1 - d) / n)
        dangling = sum(r[idx[x]] for x in nodes if out[x] == 0)
        new += d * dangling / n
        for a, b, w in edges:
            new[idx[b]] += d * r[idx[a]] * w / out[a]
        r = new
    return dict(zip(nodes, r))


def test_pagerank_matches_power_iteration(spark):
    shared_work_root(spark)
    e = spark.createDataFrame(EDGES, "src string, dst string, weight double")
    got = {r.id: r.rank for r in pagerank(e).collect()}
    want = _pagerank_reference(EDGES)
    assert set(got) == set(want)
    assert sum(got.values()) == pytest.approx(1.0, rel=1e-6)
    for k in want:
        assert got[k] == pytest.approx(want[k], rel=1e-4)


@pytest.fixture(scope="module")
def medium_star(spark, medium_root):
    return StarSchema.from_feeds(spark, medium_root)


def test_approx_distinct_drivers_within_bounds(medium_star):
    fact = medium_star.fact_delivery
    exact = {r.delivery_day: r.n for r in fact.groupBy("delivery_day").agg(F.count_distinct("driver_id").alias("n")).collect()}
    approx = {r.delivery_day: r.approx_drivers for r in estimates.approx_distinct_drivers_daily(fact).collect()}
    assert set(approx) == set(exact)
    for day, n in exact.items():
        assert approx[day] == n if n < 100 else abs(approx[day] - n) <= 0.05 * n


def test_delay_quantiles_within_rank_tolerance(medium_star):
    fact, locs = medium_star.fact_delivery, medium_star.dim_location
    got = {r.zone: r for r in estimates.approx_delay_quantiles_by_zone(fact, locs).collect()}
    rows = fact.join(locs.select(F.col("location_id").alias("delivery_location_id"), "zone"), "delivery_location_id", "left")
    delays = defaultdict(list)
    for r in rows.filter(F.col("delay_minutes").isNotNull()).select("zone", "delay_minutes").collect():
        delays[r.zone].append(r.delay_minutes)
    assert set(got) == set(delays)
    for zone, values in delays.items():
        values.sort()
        n = len(values)
        assert got[zone].n_delays == n
        for q, v in ((0.5, got[zone].p50_delay), (0.9, got[zone].p90_delay), (0.99, got[zone].p99_delay)):
            target = math.ceil(q * n)
            lo = values.index(v) + 1
            hi = n - values[::-1].index(v)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_heavy_hitters_and_sample(spark, medium_root, medium_star):
    events = spark.read.parquet(f"{medium_root}/event_feed.parquet").filter(F.col("location_id").isNotNull())
    total = events.count()
    exact = {r.location_id: r["count"] for r in events.groupBy("location_id").count().collect()}
    got = {r.location_id: r.approx_events for r in estimates.heavy_hitter_locations(events).collect()}
    assert {k for k, v in exact.items() if v >= 0.01 * total} <= set(got)
    assert all(exact[k] >= 0.009 * total and abs(v - exact[k]) <= 0.001 * total for k, v in got.items())
    fact, locs = medium_star.fact_delivery, medium_star.dim_location
    sample = estimates.sample_by_zone(fact, locs)
    zones = fact.join(locs.select(F.col("location_id").alias("delivery_location_id"), "zone"), "delivery_location_id", "left")
    n_by_zone = {r.zone: r["count"] for r in zones.groupBy("zone").count().collect()}
    kept = {r.zone: r["count"] for r in sample.groupBy("zone").count().collect()}
    assert sample.select("delivery_id").distinct().count() == sample.count()
    for zone, n in n_by_zone.items():
        k = kept.get(zone, 0)
        assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 1


def _auc(y, s):
    import pandas as pd

    ranks = pd.Series(s).rank().values
    y = np.asarray(y, dtype=float)
    pos = y.sum()
    neg = len(y) - pos
    return (ranks[y == 1].sum() - pos * (pos + 1) / 2) / (pos * neg)


def test_components_of_a_chain_longer_than_any_fixed_number_of_rounds(spark):
    vertices = spark.range(700).select("id")
    edges = spark.range(699).selectExpr("id as src", "id + 1 as dst")
    assert {r.component for r in connected_components(vertices, edges).collect()} == {0}
