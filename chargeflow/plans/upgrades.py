"""Which sites to upgrade to fast charging, so that each upgrade helps the most sites still without."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chargeflow.plans.spatial import PLACE, near_places


def upgrade_plan(nearest_fast: DataFrame, max_km: float = 50.0) -> DataFrame:
    """Sites in order of choice, each the one that reaches most sites still uncovered (ties:
    smallest ID), until none is left: ``step`` from 1, ``ID`` and ``newly_covered``.

    ``nearest_fast`` holds the points of the sites (``ID`` and place; a site may have several) and
    ``distance_km`` to the nearest fast charger, NULL without one.  A site is uncovered if that is more
    than ``max_km`` for all its points, and reaches those with a point within ``max_km`` of one of its own.

    Choosing one site at a time would take a job per site.  A choice only lowers the benefit of
    sites that reach some of the same ones, so each round takes every site that is the best one for all
    it reaches.  Sorted by benefit and ID, these are the choices one at a time."""
    links = _links(nearest_fast, max_km).checkpoint()
    chosen = []
    while not links.isEmpty():
        benefit = links.groupBy("ID").agg(F.sum("sites").alias("newly_covered"))
        rank = F.struct((-F.col("newly_covered")).alias("order"), "ID")
        best = links.join(benefit, "ID").groupBy("target").agg(F.first("sites").alias("sites"), F.min(rank).alias("best"))
        won = best.groupBy("best").agg(F.sum("sites").alias("newly_covered")).where("newly_covered = -best.order")
        chosen.append(won.select("best.ID", "newly_covered").checkpoint())
        covered = links.join(chosen[-1], "ID", "left_semi").select("target").distinct()
        links = links.join(covered, "target", "left_anti").checkpoint()
    none = links.select("ID", F.col("sites").alias("newly_covered"))
    return _numbered(reduce(DataFrame.unionAll, chosen, none))


def _links(nearest_fast: DataFrame, max_km: float) -> DataFrame:
    """``(target, sites, ID)``: ``ID`` reaches the ``sites`` uncovered sites that ``target`` stands for.

    Sites whose only point is the same reach the same ones, so the smallest ID stands for them all."""
    place = F.struct(*PLACE)
    far = F.coalesce(F.col("distance_km") > max_km, F.lit(True))
    sites = nearest_fast.groupBy("ID").agg(F.min(place).alias("low"), F.max(place).alias("high"), F.every(far).alias("far"))
    alike = sites.groupBy("low", F.when(F.col("low") != F.col("high"), F.col("ID")).alias("apart")) \
        .agg(F.min("ID").alias("ID"), F.count_if("far").alias("sites"))
    points = nearest_fast.join(alike.select("ID", "sites"), "ID").select("ID", "sites", *PLACE).distinct().checkpoint()
    uncovered = points.where("sites > 0")
    near = near_places(uncovered.select(*PLACE).distinct(), max_km, others=points.select(*PLACE).distinct())
    return near.join(uncovered.withColumnRenamed("ID", "target"), PLACE) \
        .join(points.select("ID", place.alias("t")), "t").select("target", "sites", "ID").distinct()


def _numbered(chosen: DataFrame) -> DataFrame:
    """Steps by benefit and ID, counted within sorted partitions and then across them."""
    order = [F.desc("newly_covered"), F.asc("ID")]
    parts = chosen.orderBy(*order).withColumn("part", F.spark_partition_id()).checkpoint()
    sizes = parts.groupBy("part").agg(F.count(F.lit(1)).alias("size"))
    before = sizes.select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("before"))
    step = F.col("before") + F.row_number().over(Window.partitionBy("part").orderBy(*order))
    return parts.join(before, "part").select(step.cast("int").alias("step"), "ID", "newly_covered")
