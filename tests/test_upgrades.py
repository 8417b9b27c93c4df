"""The upgrade plan against choosing one site at a time."""

from __future__ import annotations

import math
import random

from chargeflow import jobs
from chargeflow.plans.upgrades import upgrade_plan

POINTS = "ID long, latitude double, longitude double, distance_km double"


def km(a, b):
    (la, lo), (lb, lp) = [tuple(map(math.radians, p)) for p in (a, b)]
    h = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((lp - lo) / 2) ** 2
    return 2 * 6371.0088 * math.asin(math.sqrt(min(h, 1.0)))


def one_at_a_time(rows, max_km=50.0):
    places, covered = {}, set()
    for site, lat, lon, distance in rows:
        places.setdefault(site, set()).add((lat, lon))
        if distance is not None and distance <= max_km:
            covered.add(site)
    open_ = places.keys() - covered
    reach = {a: {b for b in open_ if any(km(p, q) <= max_km for p in places[a] for q in places[b])} for a in places}
    plan = []
    while open_:
        best = min(reach, key=lambda a: (-len(reach[a] & open_), a))
        plan.append((len(plan) + 1, best, len(reach[best] & open_)))
        open_ = open_ - reach[best]
    return plan


def test_same_choices_as_one_at_a_time(spark):
    # Invented sites: scattered, many at one place, a long row with equal gaps, and some with two points.
    rng = random.Random(3)
    rows = [(i, rng.uniform(40, 44), rng.uniform(-100, -95), rng.choice([None, 20.0, 80.0, 300.0])) for i in range(150)]
    rows += [(200 + i, 30.0, -90.0, 70.0) for i in range(40)] + [(300 + i, 0.0, i * 0.4, None) for i in range(25)]
    rows += [(i, rng.uniform(40, 44), rng.uniform(-100, -95), 60.0) for i in range(0, 150, 9)] + rows[:5]
    found = upgrade_plan(spark.createDataFrame(rows, POINTS))
    assert found.dtypes == [("step", "int"), ("ID", "bigint"), ("newly_covered", "bigint")]
    assert sorted(map(tuple, found.collect())) == one_at_a_time(rows)


def test_nothing_to_upgrade(spark):
    assert upgrade_plan(spark.createDataFrame([(1, 1.0, 1.0, 50.0)], POINTS)).count() == 0
    assert upgrade_plan(spark.createDataFrame([], POINTS)).count() == 0


def test_plan_of_the_newest_snapshot(spark, sf001):
    nearest = jobs.nearest_fast_charger(spark, sf001).select("ID", "latitude", "longitude", "distance_km").collect()
    assert sorted(map(tuple, jobs.fast_charger_upgrade_plan(spark, sf001).collect())) == one_at_a_time(nearest)
