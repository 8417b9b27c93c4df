"""Distance queries between sites: pairs within a radius, nearest neighbours and
duplicate clusters, all as grid-bucketed equi-joins.

Coordinates become points of the unit sphere, bucketed into cubes.  Cubes have the
same size everywhere, so neither the poles nor the antimeridian need care, and all
points within half an edge length of a point lie in its own cube or the 7 on its nearer sides.
Sites that share a coordinate are searched for as one.

Nearest-neighbour search looks into each point's own cube first, small enough to hold few
targets, and then only into the cubes that something nearer can lie in.  Points with nothing in their
cube try larger ones.  The few points still without an answer descend from large cubes
to small ones, keeping only cubes that can hold something nearer than a target already known.
"""

from __future__ import annotations

import itertools
import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from chargeflow.functions import EARTH_RADIUS_KM, haversine_km, valid_coordinates
from chargeflow.operators.components import connected_components

CELL = ["cx", "cy", "cz"]
PLACE = ["latitude", "longitude"]
NEAR = (6, 4)  # first and last search near a point: cubes of edge 2 * 4 ** -k, about 3 and 50 km on the ground
CROWD = 16  # targets in a target's cube, on average, above which the first search is a closer one
CLOSEST = 12  # of about 40 cm; targets that crowd there are not told apart by smaller cubes
ZONE = ["zx", "zy", "zz"]
ZONES = 24  # zones in a row that a drive crosses
DESCENT = range(1, 7)  # cube edges 4 ** -k


def site_points(records: DataFrame) -> DataFrame:
    """Distinct (ID, latitude, longitude) with non-NULL ID and valid coordinates."""
    lat, lon = F.col("AddressInfo.Latitude"), F.col("AddressInfo.Longitude")
    return records.where(F.col("ID").isNotNull() & valid_coordinates(lat, lon)).select(
        "ID", lat.alias("latitude"), lon.alias("longitude")).distinct()


def _on_sphere(df: DataFrame) -> DataFrame:
    """Adds x, y and z on the unit sphere."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    return df.withColumns({"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)})


def _cell(edge: float) -> list[Column]:
    return [F.floor(F.col(axis) / F.lit(edge)).alias(name) for axis, name in zip("xyz", CELL)]


def _offsets(reach: int = 1) -> Column:
    """The cube offsets around a cube, to be exploded; itself included."""
    steps = itertools.product(range(-reach, reach + 1), repeat=3)
    return F.array(*[F.struct(*[F.lit(d).alias(n) for d, n in zip(step, CELL)]) for step in steps])


def _around(df: DataFrame, reach: float) -> DataFrame:
    """A copy of each row for every cube of edge ``2 * reach`` with points at most ``reach`` away."""
    # Rounding finds the border on the nearer side of each axis; the cubes on both sides of it are enough.
    border = [F.floor(F.col(axis) / F.lit(2 * reach) + 0.5) for axis in "xyz"]
    near = [F.struct(*[(b - d).alias(n) for b, d, n in zip(border, step, CELL)]) for step in itertools.product((0, 1), repeat=3)]
    return df.select("*", F.explode(F.array(*near)).alias("o")).select(*df.columns, "o.*")


def _chord(km: float) -> float:
    return 2 * math.sin(min(km / EARTH_RADIUS_KM, math.pi) / 2)


def _km_apart() -> Column:
    return haversine_km(F.col("latitude"), F.col("longitude"), F.col("t.latitude"), F.col("t.longitude"))


def near_places(places: DataFrame, radius_km: float, keys: list[str] = (), others: DataFrame | None = None) -> DataFrame:
    """Pairs of places (distinct ``latitude``, ``longitude`` and ``keys``) with equal keys
    at most ``radius_km`` apart, each place with itself included: the keys, the place,
    the other one as struct ``t``, and ``distance_km``.  The other one is from ``others``,
    by default ``places`` too."""
    edge = _chord(radius_km) * (1 + 1e-6) + 1e-12
    p = _on_sphere(places.select(*keys, *PLACE))
    q = p if others is None else _on_sphere(others.select(*keys, *PLACE))
    return _around(p, edge).join(q.select(*keys, F.struct(*PLACE).alias("t"), *_cell(2 * edge)), [*keys, *CELL]).select(
        *keys, *PLACE, "t", _km_apart().alias("distance_km")).where(F.col("distance_km") <= radius_km)


def pairs_within(points: DataFrame, radius_m: float) -> DataFrame:
    """Pairs of IDs id_a < id_b with some points within ``radius_m``, and their
    smallest distance in metres."""
    near = near_places(points.select(*PLACE).distinct(), radius_m / 1000.0)
    a = points.select(F.col("ID").alias("id_a"), *PLACE)
    b = points.select(F.col("ID").alias("id_b"), F.struct(*PLACE).alias("t"))
    return near.join(a, PLACE).join(b, "t").where("id_a < id_b").groupBy("id_a", "id_b").agg(
        (F.min("distance_km") * 1000.0).alias("distance_m"))


def nearest(points: DataFrame, targets: DataFrame, exclude_same_id: bool) -> DataFrame:
    """For every point, the closest target (ties to the smallest target ID).

    Returns ``ID, latitude, longitude, target_id, distance_km``; both NULL when
    no eligible target exists."""
    keys = ["ID", *PLACE]
    # Of the targets at one place, only the two smallest IDs can be an answer.
    order = F.row_number().over(Window.partitionBy(*PLACE).orderBy("ID"))
    first = targets.select(*keys).distinct().withColumn("n", order).where("n <= 2")
    places = _on_sphere(first.groupBy(*PLACE).agg(F.min("ID").alias("low"), F.max("ID").alias("high"))).checkpoint()
    remaining = points.select(*keys)
    settled = []
    for k in range(_first_search(places), NEAR[1] - 1, -1):
        edge = 2 * 4.0 ** -k
        cubes = places.select(F.struct("low", "high", *PLACE).alias("t"), *_cell(edge))
        # Grouped by cube too, the rows stay where the join has put them.
        own = _on_sphere(remaining).select(*keys, *_cell(edge)).join(cubes, CELL, "left")
        known = own.groupBy(*keys, *CELL).agg(F.min(_candidate(exclude_same_id)).alias("b")) \
            .select(*keys, "b.target_id", "b.distance_km").checkpoint()
        settled += _improved(known.where("distance_km IS NOT NULL"), cubes, edge, exclude_same_id)
        remaining = known.where("distance_km IS NULL").select(*keys)
        if remaining.isEmpty():
            break
    else:
        far = _descend(_on_sphere(remaining), places, exclude_same_id).groupBy(*keys) \
            .agg(F.min(_candidate(exclude_same_id)).alias("b")).select(*keys, "b.target_id", "b.distance_km")
        settled.append(remaining.join(far, keys, "left").checkpoint())
    return reduce(DataFrame.unionByName, settled)


def _improved(known: DataFrame, cubes: DataFrame, edge: float, exclude_same_id: bool) -> list[DataFrame]:
    """The closest targets of points that know the closest one in their own cube, in two parts.

    Anything nearer lies within that distance.  Most points are done, as that stays in their cube; the
    others look into the further cubes that it touches."""
    keys = ["ID", *PLACE]
    reach = 2 * F.sin(F.col("distance_km") / (2 * EARTH_RADIUS_KM)) * (1 + 1e-9) + 1e-12
    ends = [[F.floor((F.col(axis) + sign * reach) / edge) for sign in (-1, 0, 1)] for axis in "xyz"]
    inside = reduce(Column.__and__, (low == high for low, _, high in ends))
    placed = _on_sphere(known)
    others = placed.where(~inside).select(*known.columns, *[own.alias(f"own_{n}") for n, (_, own, _) in zip(CELL, ends)],
                                          *[F.sequence(low, high).alias(f"all_{n}") for n, (low, _, high) in zip(CELL, ends)])
    for n in CELL:
        others = others.withColumn(n, F.explode(f"all_{n}")).drop(f"all_{n}")
    others = others.where(~reduce(Column.__and__, (F.col(n) == F.col(f"own_{n}") for n in CELL))).select(*known.columns, *CELL)
    best = F.least(F.struct("distance_km", "target_id"), _candidate(exclude_same_id))  # skips NULL
    found = others.join(cubes, CELL, "left").groupBy(*keys).agg(F.min(best).alias("b"))
    return [placed.where(inside).select(*known.columns), found.select(*keys, "b.target_id", "b.distance_km").checkpoint()]


def _first_search(places: DataFrame) -> int:
    """The largest cubes to begin with, as an exponent, in which places do not crowd."""
    for k in range(NEAR[0], CLOSEST):
        cubes = places.groupBy(*_cell(2 * 4.0 ** -k)).agg(F.count(F.lit(1)).cast("double").alias("n"))
        if (cubes.agg(F.sum(F.col("n") * F.col("n")) / F.sum("n")).first()[0] or 0) <= CROWD:
            return k
    return CLOSEST


def _answer(exclude_same_id: bool) -> Column:
    """The smallest eligible ID at the place ``t``, NULL when there is none."""
    if not exclude_same_id:
        return F.col("t.low")
    return F.when(F.col("t.low") != F.col("ID"), F.col("t.low")).when(F.col("t.high") != F.col("ID"), F.col("t.high"))


def _candidate(exclude_same_id: bool) -> Column:
    """The place ``t`` as an answer that sorts by distance and ID, NULL when it is none."""
    answer = _answer(exclude_same_id)
    return F.when(answer.isNotNull(), F.struct(_km_apart().alias("distance_km"), answer.alias("target_id")))


def _descend(points: DataFrame, places: DataFrame, exclude_same_id: bool) -> DataFrame:
    """Pairs of each point with the places in small cubes that can hold its closest one.

    Every cube knows one of its places.  The nearest of those known places bounds the
    answer, and cubes that lie farther off are left out before the next smaller size."""
    place = F.struct(*places.columns).alias("t")
    levels = {DESCENT[-1]: places.select(place, *_cell(4.0 ** -DESCENT[-1])).groupBy(*CELL).agg(F.min("t").alias("t"))}
    for k in reversed(DESCENT[:-1]):
        up = [F.floor(F.col(n) / 4).alias(n) for n in CELL]
        levels[k] = levels[k + 1].select(*up, "t").groupBy(*CELL).agg(F.min("t").alias("t"))
    columns = ["ID", *PLACE, "x", "y", "z"]
    cubes = points.select(*columns, F.explode(_offsets()).alias("o")).select(*columns, "o.*")  # of edge 1
    for k in DESCENT:
        edge = 4.0 ** -k
        parts = levels[k].select(*[F.floor(F.col(n) / 4).alias(n) for n in CELL],
                                 *[F.col(n).alias(f"sub_{n}") for n in CELL], "t")
        known = F.when(_answer(exclude_same_id).isNotNull(), _length([F.col(a) - F.col(f"t.{a}") for a in "xyz"]))
        middle = _length([F.col(a) - (F.col(f"sub_{n}") + 0.5) * edge for a, n in zip("xyz", CELL)])
        bound = F.min("known").over(Window.partitionBy("ID", *PLACE))
        cubes = cubes.join(parts, CELL).withColumn("known", known) \
            .withColumn("least", middle - edge * math.sqrt(3) / 2).withColumn("bound", bound) \
            .where("bound IS NULL OR least <= bound + 1e-9") \
            .select(*columns, *[F.col(f"sub_{n}").alias(n) for n in CELL])
    return cubes.join(places.select(place, *_cell(4.0 ** -DESCENT[-1])), CELL)


def _length(parts: list[Column]) -> Column:
    return F.sqrt(sum((p * p for p in parts[1:]), parts[0] * parts[0]))


def coverage_gaps(nearest_fast: DataFrame, max_km: float = 50.0) -> DataFrame:
    """Half-degree cells with sites, all of them more than ``max_km`` from a fast charger in any
    cell: distinct sites, and the distance of the best placed one."""
    corner = [(F.floor(F.col(c) * 2) / 2).alias(f"cell_{c[:3]}") for c in PLACE]
    cells = nearest_fast.select("ID", "distance_km", *corner) \
        .groupBy("cell_lat", "cell_lon").agg(F.count_distinct("ID").alias("sites"), F.min("distance_km").alias("nearest_km"))
    return cells.where(F.coalesce(F.col("nearest_km") > max_km, F.lit(True)))


def stops_from(points: DataFrame, range_km: float = 250.0, start_id: int | None = None) -> DataFrame:
    """The fewest drives of at most ``range_km`` that lead from one site to each other one.

    ``points`` holds ``ID`` and place; a site may have several.  ``start_id`` is the smallest ID by
    default.  ``hops`` is NULL for sites that no chain of drives reaches.  Each round
    looks only around the sites the last one reached for sites not reached yet, so no table
    of links is made."""
    edge = _chord(range_km) / ZONES + 1e-12
    if start_id is None:
        start_id = points.agg(F.min("ID")).first()[0]
    zone = [F.floor(F.col(axis) / edge).alias(n) for axis, n in zip("xyz", ZONE)]
    points = _on_sphere(points.select("ID", *PLACE)).select("ID", *PLACE, *zone).checkpoint()
    reached = points.where(F.col("ID") == F.lit(start_id)).select("ID").distinct().withColumn("hops", F.lit(0)).checkpoint()
    left = points.where(F.col("ID") != F.lit(start_id))
    parts, hops, new = [reached], 0, reached
    while not new.isEmpty():
        hops += 1
        frontier = points.join(new, "ID", "left_semi").select(*PLACE, *ZONE).distinct()
        new = _in_range(left, frontier, range_km, edge).distinct().withColumn("hops", F.lit(hops)).checkpoint()
        left = left.join(new, "ID", "left_anti").checkpoint()
        parts.append(new)
    out = left.select("ID").distinct().withColumn("hops", F.lit(None).cast("int"))
    for part in parts:
        out = out.unionByName(part)
    return out


def _in_range(points: DataFrame, others: DataFrame, range_km: float, edge: float) -> DataFrame:
    """IDs of the points with one of the others at most ``range_km`` away.

    Both carry their zone, a cube of edge ``edge``.  The distance between two zones settles most points
    at once; only those of zones at the very end of the range are compared one by one."""
    chord, slack = _chord(range_km), math.sqrt(3) * edge  # places are that much nearer or farther than their zones' middles
    reach = (chord + slack) * (1 + 1e-6)
    middle = [((F.col(n) + 0.5) * edge).alias(axis) for axis, n in zip("xyz", ZONE)]
    gap = _length([F.col(axis) - F.col(f"t.{axis}") for axis in "xyz"])
    there = others.select(*ZONE).distinct().select(*ZONE, *middle)
    there = there.select(F.struct(*there.columns).alias("t"), *_cell(2 * reach))

    def near(zones: DataFrame) -> DataFrame:
        return _around(zones.select(*ZONE, *middle), reach).join(there, CELL).withColumn("gap", gap).where(F.col("gap") <= reach)

    nearest_zone = near(points.select(*ZONE).distinct()).groupBy(*ZONE).agg(F.min("gap").alias("gap")).checkpoint()
    sure = F.col("gap") <= (chord - slack) * (1 - 1e-6)
    whole = points.join(nearest_zone.where(sure), ZONE, "left_semi").select("ID")
    pairs = near(nearest_zone.where(~sure)).select(*ZONE, *[F.col(f"t.{n}").alias(f"t{n}") for n in ZONE])
    targets = others.select(F.struct(*PLACE).alias("t"), *[F.col(n).alias(f"t{n}") for n in ZONE])
    some = points.join(pairs, ZONE).join(targets, [f"t{n}" for n in ZONE]).where(_km_apart() <= range_km).select("ID")
    return whole.unionAll(some)


def duplicate_site_clusters(records: DataFrame, radius_m: float = 50.0) -> DataFrame:
    """Sites of the same operator within ``radius_m`` of each other, grouped
    transitively; one row per ID in a cluster of two or more."""
    lat, lon = F.col("AddressInfo.Latitude"), F.col("AddressInfo.Longitude")
    pts = records.where(F.col("ID").isNotNull() & F.col("OperatorID").isNotNull()
                        & valid_coordinates(lat, lon)).select(
        "OperatorID", "ID", lat.alias("latitude"), lon.alias("longitude")).distinct()
    # Sites at one place are linked to the smallest ID there, and places through those IDs.
    here = ["OperatorID", *PLACE]
    places = pts.groupBy(*here).agg(F.min("ID").alias("first")).checkpoint()
    other = places.select("OperatorID", F.struct(*PLACE).alias("t"), F.col("first").alias("dst"))
    near = near_places(places, radius_m / 1000.0, ["OperatorID"]).join(places, here).join(other, ["OperatorID", "t"])
    links = near.select(F.col("first").alias("src"), "dst").unionAll(
        pts.join(places, here).select("ID", "first"))
    comp = connected_components(links).toDF("ID", "cluster_id")
    sizes = comp.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comp.join(sizes, "cluster_id").where(F.col("cluster_size") >= 2).select(
        "ID", "cluster_id", "cluster_size")
