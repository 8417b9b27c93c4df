"""k-means regions are a Lloyd fixed point; power imputation beats the median baseline."""

from __future__ import annotations

import random
import statistics

import numpy as np
import pytest
from pyspark.ml.clustering import KMeans
from pyspark.sql import functions as F

from chargeflow import jobs
from chargeflow.plans import models
from tests.conftest import duck_rows
from chargeflow.plans.reports_sql import NEWEST_CTE, VALID_SQL


def test_kmeans_is_a_fixed_point(spark, sf001):
    rows = jobs.site_kmeans_clusters(spark, sf001).collect()
    pts = duck_rows("WITH " + NEWEST_CTE + " SELECT DISTINCT ID, AddressInfo.Latitude, AddressInfo.Longitude "
                    f"FROM newest WHERE ID IS NOT NULL AND {VALID_SQL}", sf001)
    assert len(rows) == len(pts)
    k = min(40, len({(p[1], p[2]) for p in pts}))
    clusters = {}
    for r in rows:
        clusters.setdefault(r["cluster"], []).append(r)
    assert set(clusters) == set(range(k))
    cents = {}
    for c, members in clusters.items():
        lat = sum(m["latitude"] for m in members) / len(members)
        lon = sum(m["longitude"] for m in members) / len(members)
        assert abs(lat - members[0]["centroid_lat"]) <= 1e-6 and abs(lon - members[0]["centroid_lon"]) <= 1e-6
        cents[c] = (lat, lon)
    for r in rows:
        own = (r["latitude"] - cents[r["cluster"]][0]) ** 2 + (r["longitude"] - cents[r["cluster"]][1]) ** 2
        best = min((r["latitude"] - a) ** 2 + (r["longitude"] - b) ** 2 for a, b in cents.values())
        assert own <= best + 1e-9


@pytest.mark.parametrize("border", [40, 50_000])
def test_kmeans_trains_on_cells_and_settles_near_borders(spark, monkeypatch, border):
    trained = []

    class Counted(KMeans):
        def fit(self, rows):
            trained.append(rows.count())
            return super().fit(rows)

    monkeypatch.setattr(models, "KMeans", Counted)
    monkeypatch.setattr(models, "BORDER", border)
    draw = random.Random(4)
    points = [(i, draw.gauss(10, 0.3), draw.gauss(20, 0.3)) for i in range(3000)]
    rows = models.kmeans_sites(spark.createDataFrame(points + points[:500], "ID long, latitude double, longitude double"), k=6).collect()
    assert len(rows) == 3500 and trained[0] < 1000
    places, cluster = np.array([(r.latitude, r.longitude) for r in rows]), np.array([r.cluster for r in rows])
    means = np.array([places[cluster == c].mean(axis=0) for c in range(6)])
    assert np.allclose(means[cluster], [(r.centroid_lat, r.centroid_lon) for r in rows], rtol=0, atol=1e-8)
    assert (((places[:, None] - means) ** 2).sum(axis=2).argmin(axis=1) == cluster).all()


def test_kmeans_of_few_places(spark):
    points = [(1, 10.0, 20.0), (2, 10.0, 20.0), (3, 10.001, 20.0), (4, 10.0, 20.001)]
    for some, clusters in ((points, 3), (points[:2], 1), ([], 0)):
        rows = models.kmeans_sites(spark.createDataFrame(some, "ID long, latitude double, longitude double")).collect()
        assert len(rows) == len(some) and {r.cluster for r in rows} == set(range(clusters))
        assert all((r.latitude, r.longitude) == (r.centroid_lat, r.centroid_lon) for r in rows)


def test_imputation_beats_median_baseline(spark, sf001):
    t = jobs.FeedTables(spark, sf001)
    out = jobs.impute_missing_power(spark, sf001)
    rows = out.collect()
    assert all(r["predicted_kw"] is not None and 0 <= r["predicted_kw"] <= 1000 for r in rows)
    held = [r for r in rows if r["held_out"]]
    assert held
    e = jobs._distinct_newest(t).select(F.explode("Connections").alias("c")).select(
        F.col("c.ID").alias("cid"), F.col("c.PowerKW").alias("kw"), F.col("c.CurrentTypeID").alias("ct")) \
        .where(F.col("cid").isNotNull() & (F.col("kw") > 0) & (F.col("kw") <= 1000) & (F.col("cid") % 5 != 0))
    train = e.collect()
    overall = statistics.median(r["kw"] for r in train)
    by_ct = {}
    for r in train:
        by_ct.setdefault(r["ct"], []).append(r["kw"])
    med = {k: statistics.median(v) for k, v in by_ct.items()}
    cts = {r["cid"]: r["ct"] for r in jobs._distinct_newest(t).select(F.explode("Connections").alias("c"))
           .select(F.col("c.ID").alias("cid"), F.col("c.CurrentTypeID").alias("ct")).collect()}
    model_mae = sum(abs(r["predicted_kw"] - r["actual_kw"]) for r in held) / len(held)
    base_mae = sum(abs(med.get(cts.get(r["connection_id"]), overall) - r["actual_kw"]) for r in held) / len(held)
    assert model_mae <= 0.6 * base_mae, (model_mae, base_mae)
