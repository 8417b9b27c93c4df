"""Point-in-polygon time-zone assignment as a banded equi-join.

Spark has no spatial predicate, and a per-row lookup library would run a
Python call for every site.  Instead the zone polygons are exploded into
edges, each edge is copied into every latitude band it spans, and points are
joined to the edges of their band.  A point lies in a polygon when a ray from
it towards +x crosses an odd number of the polygon's edges (even-odd rule, so
holes exclude).  The whole test is a join and two aggregations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def polygon_edges(zones: DataFrame) -> DataFrame:
    """Non-horizontal ring edges ``(polygon_id, zone, xa, ya, xb, yb)`` with ``ya < yb``.

    Rings close implicitly; rings of fewer than three points contain nothing and
    yield no edge.  All rings of a polygon count together, so holes subtract."""
    rings = zones.select("polygon_id", "zone", F.explode("rings").alias("ring")).where(
        F.size("ring") >= 3)
    pts = rings.select("polygon_id", "zone", "ring", F.posexplode("ring").alias("i", "p"))
    nxt = F.get(F.col("ring"), (F.col("i") + 1) % F.size("ring"))
    e = pts.select("polygon_id", "zone", F.col("p.x").alias("x1"), F.col("p.y").alias("y1"),
                   nxt["x"].alias("x2"), nxt["y"].alias("y2"))
    e = e.where(F.col("y1") != F.col("y2"))
    low_first = F.col("y1") < F.col("y2")
    return e.select(
        "polygon_id", "zone",
        F.when(low_first, F.col("x1")).otherwise(F.col("x2")).alias("xa"),
        F.least("y1", "y2").alias("ya"),
        F.when(low_first, F.col("x2")).otherwise(F.col("x1")).alias("xb"),
        F.greatest("y1", "y2").alias("yb"),
    )


def banded_edges(edges: DataFrame, band_deg: float) -> DataFrame:
    """Copy each edge into every latitude band ``floor(y / band_deg)`` it spans."""
    lo = F.floor(F.col("ya") / band_deg)
    hi = F.floor(F.col("yb") / band_deg)
    return edges.withColumn("band", F.explode(F.sequence(lo, hi)))


def assign_timezone(points: DataFrame, zones: DataFrame, lat: str = "latitude",
                    lon: str = "longitude", band_deg: float = 0.25) -> DataFrame:
    """``(latitude, longitude, timezone)`` for each distinct non-NULL point.

    ``timezone`` is the smallest zone name (binary order) among polygons
    containing the point, NULL when none does.  The distinct step hash-partitions
    the points by coordinate; the edge join and both aggregations then reuse
    that partitioning, so the query shuffles once."""
    pts = (points.select(F.col(lat).alias("latitude"), F.col(lon).alias("longitude"))
           .where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
           .distinct()
           .withColumn("band", F.floor(F.col("latitude") / band_deg)))
    edges = banded_edges(polygon_edges(zones), band_deg)
    y, x = F.col("latitude"), F.col("longitude")
    crosses = (
        (pts["band"] == edges["band"]) & (edges["ya"] <= y) & (y < edges["yb"])
        & (x < edges["xa"] + (y - edges["ya"]) * (edges["xb"] - edges["xa"])
           / (edges["yb"] - edges["ya"]))
    )
    hits = pts.join(edges, crosses, "left").select("latitude", "longitude", "polygon_id", "zone")
    per_polygon = hits.groupBy("latitude", "longitude", "polygon_id", "zone").agg(
        F.count("polygon_id").alias("crossings"))
    inside = F.when(F.col("crossings") % 2 == 1, F.col("zone"))
    return per_polygon.groupBy("latitude", "longitude").agg(F.min(inside).alias("timezone"))
