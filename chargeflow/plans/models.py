"""Learned and iterative models over sites: k-means regions and power imputation.

Both train with Spark ML on distributed rows.  The k-means result is refined
with Lloyd iterations written as DataFrame steps, so the returned clusters are
a fixed point: every centroid is the mean of its points and every point sits
with its nearest centroid.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Centroid movement (degrees) below which a refinement round counts as converged;
# sums of the same points may differ in the last bits between runs.
CONVERGED_SHIFT = 1e-10
TRAINING_CELL = 0.1  # degrees; points of a cell train as one
BORDER = 50_000  # points nearest to cluster borders, on which centroids settle between rounds over all points

Centroids = list[tuple[float, float]]


def _placed(coords: DataFrame, centroids: Centroids) -> DataFrame:
    """Adds ``cluster``, the nearest centroid by planar distance (ties to the lowest index), and
    ``lead``, how much farther the second nearest one is (infinite if there is none)."""
    def place(batches):
        for batch in batches:
            places = np.stack([batch.column(c).to_numpy() for c in ("latitude", "longitude")], axis=1)
            apart = _squares(places, centroids)
            near = np.sqrt(np.partition(np.pad(apart, ((0, 0), (0, 1)), constant_values=np.inf), 1, axis=1))
            yield pa.record_batch([*batch.columns, pa.array(apart.argmin(axis=1).astype(np.int32)), pa.array(near[:, 1] - near[:, 0])],
                                  names=[*batch.schema.names, "cluster", "lead"])

    return coords.mapInArrow(place, StructType([*coords.schema.fields]).add("cluster", "integer").add("lead", "double"))


def _squares(places: np.ndarray, centroids: Centroids) -> np.ndarray:
    """Squared distances of every place to every centroid."""
    return sum((places[:, i, None] - np.array(centroids)[:, i]) ** 2 for i in (0, 1))


def _sums(placed: DataFrame) -> dict[int, tuple[float, float, float]]:
    """Per cluster: sites, and sums of their latitudes and longitudes."""
    rows = placed.groupBy("cluster").agg(F.sum("sites").alias("n"), *[
        F.sum(F.col(c) * F.col("sites")).alias(c) for c in ("latitude", "longitude")]).collect()
    return {r["cluster"]: (r["n"], r["latitude"], r["longitude"]) for r in rows}


def _shift(before: Centroids, after: Centroids) -> float:
    return max(map(math.dist, before, after))


def _settle_borders(placed: DataFrame, sums: dict[int, tuple], start: Centroids, centroids: Centroids) -> Centroids:
    """Lloyd rounds from ``centroids`` until they rest or leave the reach of ``start``, for which the points are placed.

    While no centroid is farther than that from ``start``, only points with a lead of at most twice the reach can
    change cluster.  The reach is such that these are about ``BORDER`` points; all others keep adding the same sums."""
    share = BORDER / placed.count()
    limit = placed.approxQuantile("lead", [share], share / 2)[0] if share < 1 else math.inf
    rows = placed.where((F.col("lead") < limit) | F.lit(limit == math.inf)).select("latitude", "longitude", "sites", "cluster").toPandas()
    places, sites = rows[["latitude", "longitude"]].to_numpy(), rows["sites"].to_numpy()

    def total(cluster: np.ndarray) -> np.ndarray:
        return np.stack([np.bincount(cluster, w, len(start)) for w in (sites, *(places.T * sites))], axis=1)

    inner = np.array([sums[i] for i in range(len(start))]) - total(rows["cluster"].to_numpy())
    while _shift(start, centroids) < limit / 2 * (1 - 1e-6):
        near = _squares(places, centroids).argmin(axis=1)
        n, lat, lon = (inner + total(near)).T
        if n.min() < 0.5:  # an empty cluster
            break
        before, centroids = centroids, list(zip((lat / n).tolist(), (lon / n).tolist()))
        if _shift(before, centroids) <= CONVERGED_SHIFT:
            break
    return centroids


def kmeans_sites(points: DataFrame, k: int = 40, seed: int = 11) -> DataFrame:
    """Assign ``points(ID, latitude, longitude)`` to ``min(k, distinct coordinates)``
    clusters; returns the points with ``cluster``, ``centroid_lat``, ``centroid_lon``.

    Spark ML's k-means|| seeds and trains the model on the means of small cells; Lloyd refinement
    over all points then runs until none changes cluster, with most rounds on the few near borders.  A cluster left
    empty is reseeded with the point farthest from its centroid (a distributed top-1), so all k hold points."""
    coords = points.groupBy("latitude", "longitude").agg(F.count(F.lit(1)).cast("double").alias("sites")).checkpoint()
    k = min(k, coords.count())
    if k == 0:
        return points.select("ID", "latitude", "longitude", F.lit(None).cast("int").alias("cluster"),
                             F.lit(None).cast("double").alias("centroid_lat"),
                             F.lit(None).cast("double").alias("centroid_lon"))
    vec = VectorAssembler(inputCols=["latitude", "longitude"], outputCol="features")
    cells = coords.groupBy(*[F.floor(F.col(c) / TRAINING_CELL).alias(f"cell_{c}") for c in ("latitude", "longitude")]).agg(
        *[(F.sum(F.col(c) * F.col("sites")) / F.sum("sites")).alias(c) for c in ("latitude", "longitude")], F.sum("sites").alias("sites")).checkpoint()
    centroids = [(0.0, 0.0)]
    if k > 1:
        trained = vec.transform(cells if cells.count() >= k else coords)
        model = KMeans(k=k, seed=seed, maxIter=300, tol=0.0, weightCol="sites").fit(trained)
        centroids = [(float(c[0]), float(c[1])) for c in model.clusterCenters()]
    while len(centroids) < k:
        centroids.append(centroids[-1])
    while True:
        # Assignment is a function of the centroids, so equal centroids mean a
        # fixed point has been reached.
        step = _placed(coords, centroids).checkpoint()
        sums = _sums(step)
        means = {i: (a / n, b / n) for i, (n, a, b) in sums.items()}
        empty = [i for i in range(k) if i not in means]
        for i in empty:
            means[i] = _farthest_point(step, centroids, [means[j] for j in means if j in empty])
        before, centroids = centroids, [means[i] for i in range(k)]
        shift = _shift(before, centroids)
        if not empty and shift <= CONVERGED_SHIFT:
            break
        if not empty and k > 1:
            centroids = _settle_borders(step, sums, before, centroids)
    cen = F.array(*[F.struct(F.lit(a).alias("lat"), F.lit(b).alias("lon")) for a, b in centroids])
    return _placed(points.select("ID", "latitude", "longitude"), centroids).select(
        "ID", "latitude", "longitude", "cluster",
        cen[F.col("cluster")]["lat"].alias("centroid_lat"),
        cen[F.col("cluster")]["lon"].alias("centroid_lon"))


def _farthest_point(step: DataFrame, centroids: list[tuple[float, float]],
                    taken: list[tuple[float, float]]) -> tuple[float, float]:
    """The point farthest from its centroid (a distributed top-1), skipping
    coordinates already used to reseed an empty cluster."""
    cen = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b")) for a, b in centroids])
    far = step.withColumn("_c", cen[F.col("cluster")]).withColumn(
        "_d", F.pow(F.col("latitude") - F.col("_c.a"), 2) + F.pow(F.col("longitude") - F.col("_c.b"), 2))
    for a, b in taken:
        far = far.where(~((F.col("latitude") == a) & (F.col("longitude") == b)))
    row = far.orderBy(F.col("_d").desc()).select("latitude", "longitude").first()
    return (row["latitude"], row["longitude"])


FEATURES = ["ConnectionTypeID", "CurrentTypeID", "Voltage", "Amps", "LevelID"]


def power_features(elements: DataFrame) -> DataFrame:
    """Model inputs from a connection's type, current, voltage, amperage and level.

    Missing values become -1 with a presence flag, and the electrical estimate
    volts x amps / 1000 (x sqrt 3 for three-phase) is added, since power
    follows it where both are known."""
    out = elements
    for f in FEATURES:
        out = out.withColumn(f"_has_{f}", F.col(f).isNotNull().cast("double")) \
            .withColumn(f"_f_{f}", F.coalesce(F.col(f).cast("double"), F.lit(-1.0)))
    phase = F.when(F.col("CurrentTypeID") == 20, F.lit(math.sqrt(3))).otherwise(F.lit(1.0))
    est = F.col("Voltage") * F.col("Amps") / 1000.0 * phase
    return out.withColumn("_f_estimate", F.coalesce(est, F.lit(-1.0)))


def feature_columns() -> list[str]:
    return [f"_f_{f}" for f in FEATURES] + [f"_has_{f}" for f in FEATURES] + ["_f_estimate"]


def impute_missing_power(distinct_records: DataFrame, holdout_mod: int = 5,
                         seed: int = 5) -> DataFrame:
    """Learn power from connection attributes and predict it where it is missing.

    Labels are powers in (0, 1000] kW.  Labelled connections whose ID is
    divisible by ``holdout_mod`` are held out from training and predicted for
    checking.  Returns held-out and unlabelled connections with
    ``predicted_kw`` clipped to [0, 1000]."""
    e = distinct_records.select("ID", F.explode("Connections").alias("c")).where(F.col("c.ID").isNotNull())
    e = e.select("ID", F.col("c.ID").alias("connection_id"), F.col("c.PowerKW").alias("actual_kw"),
                 *[F.col(f"c.{f}").alias(f) for f in FEATURES])
    labelled = F.col("actual_kw").isNotNull() & (F.col("actual_kw") > 0) & (F.col("actual_kw") <= 1000)
    e = power_features(e).withColumn("_labelled", labelled) \
        .withColumn("held_out", labelled & (F.col("connection_id") % holdout_mod == 0))
    train = e.where(F.col("_labelled") & ~F.col("held_out"))
    vec = VectorAssembler(inputCols=feature_columns(), outputCol="features")
    # A random forest grows all its trees in the same passes over the data, so
    # training costs a few distributed passes per tree level.
    forest = RandomForestRegressor(featuresCol="features", labelCol="actual_kw", predictionCol="_pred",
                                   numTrees=40, maxDepth=10, seed=seed)
    model = Pipeline(stages=[vec, forest]).fit(train)
    targets = e.where(F.col("held_out") | ~F.col("_labelled"))
    pred = model.transform(targets)
    clipped = F.least(F.greatest(F.coalesce(F.col("_pred"), F.lit(0.0)), F.lit(0.0)), F.lit(1000.0))
    return pred.select("ID", "connection_id", "held_out", "actual_kw", clipped.alias("predicted_kw"))
