"""Distance joins, clusters, overlap and estimates against brute force and exact answers."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from chargeflow.operators.components import connected_components
from chargeflow import jobs
from chargeflow.plans import spatial, spatial_sql as S
from chargeflow.plans.reports_sql import STATE_SQL, UNITS_CTE
from tests.conftest import assert_matches, duck_rows


@pytest.mark.parametrize("name,sql", [
    ("site_pairs_within_100m", S.SITE_PAIRS_WITHIN_100M_SQL),
    ("nearest_site_distance", S.NEAREST_SITE_DISTANCE_SQL),
    ("nearest_fast_charger", S.NEAREST_FAST_CHARGER_SQL),
    ("operator_cell_overlap", S.OPERATOR_CELL_OVERLAP_SQL),
])
def test_matches_brute_force(spark, sf001, name, sql):
    assert_matches(getattr(jobs, name)(spark, sf001), sql, sf001)


def test_duplicate_clusters_are_components_of_brute_force_links(spark, sf001):
    links = duck_rows(S.DUPLICATE_SITE_LINKS_SQL, sf001)
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in links:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for v in list(parent):
        members.setdefault(find(v), []).append(v)
    want = {v: (min(m), len(m)) for m in members.values() for v in m if len(m) >= 2}
    got = {r["ID"]: (r["cluster_id"], r["cluster_size"])
           for r in jobs.duplicate_site_clusters(spark, sf001).collect()}
    assert got == want


def test_components_follow_chains(spark):
    edges = spark.createDataFrame([(5, 4), (4, 3), (3, 2), (2, 1), (10, 11)], "src long, dst long")
    got = {r["id"]: r["component_id"] for r in connected_components(edges).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 1, 5: 1, 10: 10, 11: 10}


def test_components_of_a_long_chain(spark):
    edges = spark.range(1000).selectExpr("id AS src", "id + 1 AS dst")
    assert {r["component_id"] for r in connected_components(edges).collect()} == {0}


def test_nearest_across_antimeridian_and_isolated(spark):
    # Made-up points: two straddle the antimeridian, one is alone on the other side.
    pts = spark.createDataFrame([(1, 10.0, 179.999), (2, 10.0, -179.999), (3, -40.0, 0.0)],
                                "ID long, latitude double, longitude double")
    got = {r["ID"]: (r["target_id"], round(r["distance_km"], 3))
           for r in spatial.nearest(pts, pts, exclude_same_id=True).collect()}
    assert got[1][0] == 2 and got[2][0] == 1 and got[1][1] < 0.3
    assert got[3][0] in (1, 2) and got[3][1] > 5000


def test_nearest_matches_brute_force_at_poles_and_shared_places(spark):
    # Made-up points: many at one place, many at a pole, the rest spread over the globe.
    rng = random.Random(5)
    rows = [(i, 52.5, 13.4) for i in range(3000)] + [(3000 + i, 90.0, i * 3.6 - 180) for i in range(100)]
    rows += [(4000 + i, rng.uniform(-90, 60), rng.uniform(-180, 180)) for i in range(60)]
    pts = spark.createDataFrame(rows, "ID long, latitude double, longitude double")
    got = {r["ID"]: r for r in spatial.nearest(pts, pts, exclude_same_id=True).collect()}
    assert len(got) == len(rows)
    assert got[0]["target_id"] == 1 and got[2999]["target_id"] == 0 and got[3050]["distance_km"] < 1e-6

    def km(a, b):
        (la, lo), (lb, lp) = [(math.radians(p[1]), math.radians(p[2])) for p in (a, b)]
        h = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((lp - lo) / 2) ** 2
        return 2 * 6371.0088 * math.asin(math.sqrt(h))

    for p in rows[3100:]:
        assert got[p[0]]["distance_km"] == pytest.approx(min(km(p, q) for q in rows if q[0] != p[0]), abs=1e-6)


def test_nearest_without_another_site(spark):
    one = spark.createDataFrame([(1, 10.0, 20.0), (1, -10.0, 20.0)], "ID long, latitude double, longitude double")
    assert [r["target_id"] for r in spatial.nearest(one, one, exclude_same_id=True).collect()] == [None, None]


def test_distinct_estimates_within_bounds(spark, sf001):
    exact = {r[0]: (r[1], r[2]) for r in duck_rows(
        f"SELECT {STATE_SQL}, count(DISTINCT ID), count(DISTINCT OperatorID) FROM poi_records GROUP BY 1",
        sf001)}
    got = {r["state"]: (r["approx_sites"], r["approx_operators"])
           for r in jobs.approx_distinct_by_state(spark, sf001).collect()}
    assert set(got) == set(exact)
    for k, (es, eo) in exact.items():
        for e, a in ((es, got[k][0]), (eo, got[k][1])):
            assert abs(a - e) <= (2 if e < 40 else 0.05 * e), (k, e, a)


def test_quantiles_within_rank_error(spark, sf001):
    values = {}
    for state, kw in duck_rows("WITH " + UNITS_CTE + f" SELECT {STATE_SQL}, c.PowerKW FROM units "
                               "WHERE c.PowerKW IS NOT NULL", sf001):
        values.setdefault(state, []).append(kw)
    rows = jobs.approx_power_quantiles_by_state(spark, sf001).collect()
    assert {r["state"] for r in rows} == set(values)
    for r in rows:
        vals = values[r["state"]]
        n = len(vals)
        assert r["units"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            below = sum(x < v for x in vals)
            at_or_below = sum(x <= v for x in vals)
            assert below <= (q + 0.01) * n and at_or_below >= (q - 0.01) * n


def test_top_towns_within_bounds(spark, sf001):
    counts = dict(duck_rows("SELECT upper(regexp_replace(AddressInfo.Town, '^\\s+|\\s+$', '', 'g')) t, "
                            "count(*) FROM poi_records WHERE AddressInfo.Town IS NOT NULL GROUP BY 1", sf001))
    total = sum(counts.values())
    c20 = sorted(counts.values(), reverse=True)[19]
    got = {r["town"]: r["approx_records"] for r in jobs.approx_top_towns(spark, sf001).collect()}
    assert len(got) <= 20
    for t, c in got.items():
        assert counts[t] >= c20 - 0.002 * total and abs(c - counts[t]) <= 0.001 * total
    for t, c in counts.items():
        if c >= c20 + 0.002 * total:
            assert t in got


def test_coverage_gaps_and_states(spark, sf001):
    assert_matches(jobs.coverage_gaps_by_cell(spark, sf001), S.COVERAGE_GAPS_BY_CELL_SQL, sf001)
    assert_matches(jobs.resolve_site_state(spark, sf001), S.RESOLVE_SITE_STATE_SQL, sf001)


def test_reach_over_long_chains_and_several_points(spark):
    # Invented sites: a chain along the equator, one far off, one with points near both ends.
    rows = [(10 + i, 0.0, i * 0.9) for i in range(12)] + [(5, 60.0, 100.0), (40, 0.0, 9.9 + 0.8), (40, 0.5, 0.0), (10, 0.0, 0.0)]
    points = spark.createDataFrame(rows, "ID long, latitude double, longitude double")
    found = dict(map(tuple, spatial.stops_from(points, 101.0, 10).collect()))
    hops, frontier = {10: 0}, [10]
    while frontier:
        a = frontier.pop(0)
        for b in {r[0] for r in rows} - hops.keys():
            if any(math.hypot(x[1] - y[1], x[2] - y[2]) * 111.195 <= 101 for x in rows if x[0] == a for y in rows if y[0] == b):
                hops[b] = hops[a] + 1
                frontier.append(b)
    assert found == {i: hops.get(i) for i in {r[0] for r in rows}} and max(hops.values()) > 5
    assert dict(map(tuple, spatial.stops_from(points, 101.0).collect()))[5] == 0
    assert spatial.stops_from(points.where("false")).count() == 0


def test_crowded_places_are_searched_closely(spark):
    rng = random.Random(8)
    rows = [(i, 40 + rng.uniform(0, 0.01), -75 + rng.uniform(0, 0.01)) for i in range(600)] + [(600, 41.0, -75.0), (601, -30.0, 20.0)]
    points = spark.createDataFrame(rows, "ID long, latitude double, longitude double")
    assert spatial._first_search(spatial._on_sphere(points)) > spatial.NEAR[0]
    got = {r["ID"]: r["target_id"] for r in spatial.nearest(points, points, exclude_same_id=True).collect()}

    def chord(a, b):
        at = [(math.cos(y) * math.cos(x), math.cos(y) * math.sin(x), math.sin(y)) for y, x in (map(math.radians, p[1:]) for p in (a, b))]
        return math.dist(*at)

    assert got == {p[0]: min((q for q in rows if q[0] != p[0]), key=lambda q: chord(p, q))[0] for p in rows}


def test_only_points_near_a_border_look_into_other_cubes(spark):
    # Invented sites in two cubes of edge 0.01, whose common border is at y = 0 (longitude 0).
    rows = [(i, 0.2, 0.1 + 0.001 * i) for i in range(200)] + [(900, 0.2, 0.00003), (901, 0.2, -0.00003)]
    points = spark.createDataFrame(rows, "ID long, latitude double, longitude double")
    places = spatial._on_sphere(points.withColumns({"low": F.col("ID"), "high": F.col("ID")}))
    cubes = places.select(F.struct("low", "high", *spatial.PLACE).alias("t"), *spatial._cell(0.01))
    known = points.withColumns({"target_id": F.lit(7).cast("long"), "distance_km": F.lit(0.01)}).where("ID <> 901")
    inside, others = spatial._improved(known, cubes, 0.01, True)
    assert inside.count() == 200
    assert [(r.ID, r.target_id) for r in others.collect()] == [(900, 901)]


def test_reach_settles_zones_at_once(spark):
    # 250 km are about 2.25 degrees of latitude: the second crowd is in range as a whole, the third in part.
    rng = random.Random(9)
    rows = [(i, (0, 1.5, 3.7)[i % 3] + rng.uniform(0, 0.3), rng.uniform(0, 0.1)) for i in range(900)]
    points = spark.createDataFrame(rows, "ID long, latitude double, longitude double")
    near = {p[0]: p for p in rows}

    def km(a, b):
        y, x, v, u = map(math.radians, (*a[1:], *b[1:]))
        h = math.sin((v - y) / 2) ** 2 + math.cos(y) * math.cos(v) * math.sin((u - x) / 2) ** 2
        return 2 * 6371.0088 * math.asin(math.sqrt(h))

    want, new, hops = {0: 0}, [0], 0
    while new:
        hops += 1
        new = [i for i in near if i not in want and any(km(near[i], near[j]) <= 250 for j in new)]
        want |= dict.fromkeys(new, hops)
    assert {r["ID"]: r["hops"] for r in spatial.stops_from(points).collect()} == want
