"""Reports over one snapshot: record checks, unit rollups, rankings and variants.

Most rollups count physical units.  A connection of quantity q stands for q
units that share its power and type, so unit counts and power totals are
computed as weighted sums over connections instead of materialising one row
per unit; only the reports that need unit ordinals generate unit rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from chargeflow.functions import (
    DEFAULT_SPEED_RULES,
    canonical_text,
    charging_speed,
    feed_time,
    grid_cell,
    list_length,
    normalize_power_type,
    power_decimal,
    snapshot_time,
    unit_count,
    valid_coordinates,
)
from chargeflow.operators import expand_by_quantity
from chargeflow.plans.history import SNAP, distinct_records, element_units

TOTAL_KW = T.DecimalType(17, 2)


def state_of(records: DataFrame) -> Column:
    return canonical_text(F.col("AddressInfo.StateOrProvince"))


def connection_rows(records: DataFrame, keep: list[Column | str], outer: bool = False) -> DataFrame:
    """One row per connection with ``keep`` columns of its record plus its unit
    count ``q``, ``power_kw`` (decimal) and normalised ``power_type``.

    With ``outer`` a record without connections keeps one row with NULL
    connection fields and ``q`` = 0, so record-level counts still see it."""
    gen = F.explode_outer if outer else F.explode
    rows = records.select(*keep, gen("Connections").alias("c"))
    return rows.select(
        *[c for c in rows.columns if c != "c"],
        F.col("c"),
        F.when(F.col("c").isNull(), F.lit(0).cast("long"))
        .otherwise(unit_count(F.col("c.Quantity"))).cast("long").alias("q"),
        power_decimal(F.col("c.PowerKW")).alias("power_kw"),
        normalize_power_type(F.col("c.CurrentType.Title")).alias("power_type"),
    )


def unit_power_sum(q: Column, kw: Column) -> Column:
    """Sum of unit power over connections: each of q units carries kw; NULL if none."""
    return F.sum(F.when(q > 0, kw * q)).cast(TOTAL_KW)


# ---------------------------------------------------------------- record checks

def validate_records(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Check each record against the feed's basic rules.

    Returns ``(passed, quarantine)``: records breaking no rule unchanged, and
    records breaking some rule with the array ``rules`` of broken rule names.
    The duplicate test counts IDs with an aggregate and joins the counts back;
    NULL IDs bypass that join so they can never pile up in one task."""
    lat, lon = F.col("AddressInfo.Latitude"), F.col("AddressInfo.Longitude")
    in_range = (lat.between(-90.0, 90.0) & lon.between(-180.0, 180.0) & ~((lat == 0) & (lon == 0)))
    dup_ids = records.where(F.col("ID").isNotNull()).groupBy("ID").agg(
        F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2).select("ID", F.lit(True).alias("_dup"))
    keyed = records.where(F.col("ID").isNotNull()).join(dup_ids, "ID", "left")
    unkeyed = records.where(F.col("ID").isNull()).withColumn("_dup", F.lit(None).cast("boolean"))
    flagged = keyed.unionByName(unkeyed)
    checks = [
        ("null_id", F.col("ID").isNull()),
        ("bad_created", feed_time("DateCreated").isNull()),
        ("bad_planned", F.col("DatePlanned").isNotNull() & feed_time("DatePlanned").isNull()),
        ("bad_coordinates", lat.isNull() | lon.isNull() | ~in_range),
        ("no_connections", F.coalesce(list_length("Connections"), F.lit(0)) <= 0),
        ("duplicate_id", F.coalesce(F.col("_dup"), F.lit(False))),
    ]
    rules = F.filter(F.array(*[F.when(c, F.lit(n)) for n, c in checks]), lambda x: x.isNotNull())
    out = flagged.withColumn("rules", rules).drop("_dup")
    passed = out.where(F.size("rules") == 0).drop("rules")
    quarantine = out.where(F.size("rules") > 0)
    return passed, quarantine


def broken_rules(quarantine: DataFrame) -> DataFrame:
    """One row per record and broken rule."""
    return quarantine.select("ID", "UUID", F.explode("rules").alias("rule"))


def connection_id_conflicts(records: DataFrame) -> DataFrame:
    """Connection IDs carried by two or more distinct site IDs."""
    c = records.where(F.col("ID").isNotNull()).select("ID", F.explode("Connections.ID").alias("cid")) \
        .where(F.col("cid").isNotNull())
    g = c.groupBy(F.col("cid").alias("connection_id")).agg(
        F.count_distinct("ID").alias("site_count"), F.min("ID").alias("min_site_id"),
        F.max("ID").alias("max_site_id"))
    return g.where(F.col("site_count") >= 2)


def connector_id_collisions(records: DataFrame) -> DataFrame:
    """Derived connector keys (connection ID digits then unit ordinal digits)
    produced by two or more distinct (connection, unit) pairs."""
    c = records.select(F.explode("Connections").alias("c")).where(F.col("c.ID").isNotNull())
    units = expand_by_quantity(c.select(F.col("c.ID").alias("cid"), F.col("c.Quantity").alias("qty")),
                               "qty")
    keyed = units.select("cid", "ordinal").distinct().withColumn(
        "connector_key", F.concat(F.col("cid").cast("string"), F.col("ordinal").cast("string")))
    g = keyed.groupBy("connector_key").agg(F.count(F.lit(1)).alias("pairs"))
    return g.where(F.col("pairs") >= 2).select(
        "connector_key", "pairs",
        (F.col("connector_key").cast(T.DecimalType(38, 0)) <= F.lit(2147483647)).alias("fits_int"))


def connections_without_units(records: DataFrame) -> DataFrame:
    """Connections whose quantity is zero or negative (a NULL quantity is one unit)."""
    c = records.select("ID", F.explode("Connections").alias("c"))
    return c.where(F.col("c.Quantity").isNotNull() & (F.col("c.Quantity") <= 0)).select(
        "ID", F.col("c.ID").alias("connection_id"), F.col("c.Quantity").alias("quantity"))


def locations_without_connections(records: DataFrame) -> DataFrame:
    """Sites whose connection list is NULL or empty."""
    reason = F.when(F.col("Connections").isNull(), "null_list").when(
        list_length("Connections") == 0, "empty_list")
    return records.select("ID", reason.alias("reason")).where(F.col("reason").isNotNull()).distinct()


def number_of_points_mismatch(records: DataFrame) -> DataFrame:
    """Records whose stated number of charging points differs from their units."""
    units = element_units(F.col("Connections"))
    return records.select("ID", F.col("NumberOfPoints").alias("number_of_points"),
                          units.alias("units")).where(
        F.col("number_of_points").isNotNull() & (F.col("number_of_points") != F.col("units")))


def stale_status_sites(records: DataFrame, snapshot_path: str, max_age_days: int = 180) -> DataFrame:
    """Sites whose status update is missing or older than ``max_age_days`` before
    the snapshot's own time."""
    snap = snapshot_time(F.lit(snapshot_path))
    last = feed_time("DateLastStatusUpdate")
    # Whole days of 24 hours, whatever daylight saving the session's zone has.
    cutoff = F.timestamp_micros(F.unix_micros(snap) - F.lit(max_age_days * 86_400_000_000))
    rows = records.where(F.col("ID").isNotNull()).select("ID", last.alias("last_update")) \
        .where(F.col("last_update").isNull() | (F.col("last_update") < cutoff)).distinct()
    age = F.floor((F.unix_seconds(snap) - F.unix_seconds(F.col("last_update"))) / 86400).cast("int")
    return rows.select("ID", "last_update", age.alias("age_days"))


def state_value_variants(records: DataFrame) -> DataFrame:
    """Raw state spellings with their canonical form, record count and the number
    of spellings sharing that form.  The window runs over distinct spellings."""
    raw = records.groupBy(F.col("AddressInfo.StateOrProvince").alias("raw_state")).agg(
        F.count(F.lit(1)).alias("records"))
    raw = raw.withColumn("canonical_state", canonical_text("raw_state"))
    variants = F.count(F.lit(1)).over(Window.partitionBy("canonical_state"))
    return raw.select("raw_state", "canonical_state", "records", variants.alias("variants"))


def operator_title_variants(records: DataFrame) -> DataFrame:
    """Operators whose title is spelled in two or more ways."""
    g = records.where(F.col("OperatorInfo.ID").isNotNull()).groupBy(
        F.col("OperatorInfo.ID").alias("operator_id")).agg(
        F.count_distinct("OperatorInfo.Title").alias("titles"),
        F.min("OperatorInfo.Title").alias("first_title"), F.max("OperatorInfo.Title").alias("last_title"))
    return g.where(F.col("titles") >= 2)


# ---------------------------------------------------------------- unit rollups


def operator_summary(distinct_records: DataFrame) -> DataFrame:
    """Per operator: sites, connections, units, installed power and DC units."""
    c = connection_rows(distinct_records, ["OperatorID", "ID"], outer=True)
    return c.groupBy("OperatorID").agg(
        F.count_distinct("ID").alias("sites"),
        F.count("c").alias("connections"),
        F.sum("q").cast("long").alias("units"),
        unit_power_sum(F.col("q"), F.col("power_kw")).alias("total_kw"),
        F.sum(F.when(F.col("power_type") == "DC", F.col("q")).otherwise(0)).cast("long").alias("dc_units"))


def top_operators_by_units(distinct_records: DataFrame, k: int = 10) -> DataFrame:
    """Operators ranked by units, keeping every operator of rank <= k (ties included).

    A distributed top-k (each task keeps k rows) finds the k-th largest count;
    only operators at or above it reach the ranking window."""
    c = connection_rows(distinct_records.where(F.col("OperatorID").isNotNull()), ["OperatorID"], outer=True)
    per_op = c.groupBy("OperatorID").agg(F.sum("q").cast("long").alias("units"))
    top = per_op.orderBy(F.col("units").desc()).limit(k).select("units").collect()
    if not top:
        return per_op.select(F.lit(1).alias("rank"), "OperatorID", "units").where(F.lit(False))
    floor_units = min(r["units"] for r in top) if len(top) == k else None
    keep = per_op if floor_units is None else per_op.where(F.col("units") >= floor_units)
    rank = F.rank().over(Window.orderBy(F.col("units").desc()))
    return keep.select(rank.alias("rank"), "OperatorID", "units").where(F.col("rank") <= k)


def top_cities_per_state(records: DataFrame, k: int = 3) -> DataFrame:
    """Per state, towns whose distinct-site count ranks within the top ``k``."""
    t = records.select(state_of(records).alias("state"),
                       canonical_text(F.col("AddressInfo.Town")).alias("town"), "ID") \
        .where(F.col("state").isNotNull() & F.col("town").isNotNull())
    g = t.groupBy("state", "town").agg(F.count_distinct("ID").alias("sites"))
    rank = F.rank().over(Window.partitionBy("state").orderBy(F.col("sites").desc()))
    return g.select("state", "town", "sites", rank.alias("rank")).where(F.col("rank") <= k)


def connector_type_mix_by_state(distinct_records: DataFrame) -> DataFrame:
    """Units per state and connector type."""
    c = connection_rows(distinct_records, [state_of(distinct_records).alias("state")])
    g = c.groupBy("state", F.col("c.ConnectionType.Title").alias("connector_type")).agg(
        F.sum("q").cast("long").alias("units"))
    return g.where(F.col("units") > 0)


def power_capacity_by_state(distinct_records: DataFrame) -> DataFrame:
    """Per state: sites, units, installed power and the share of DC fast units."""
    c = connection_rows(distinct_records, [state_of(distinct_records).alias("state"), "ID"], outer=True)
    fast = (F.col("power_type") == "DC") & (F.col("power_kw") >= 50)
    g = c.groupBy("state").agg(
        F.count_distinct("ID").alias("sites"),
        F.sum("q").cast("long").alias("units"),
        unit_power_sum(F.col("q"), F.col("power_kw")).alias("total_kw"),
        F.sum(F.when(fast, F.col("q")).otherwise(0)).cast("long").alias("dc_fast_units"))
    share = F.when(F.col("units") > 0, F.col("dc_fast_units") / F.col("units"))
    return g.withColumn("dc_fast_share", share)


def status_mix_by_state(records: DataFrame) -> DataFrame:
    """Sites and records per state and feed status code."""
    return records.groupBy(state_of(records).alias("state"), "StatusTypeID").agg(
        F.count_distinct("ID").alias("sites"), F.count(F.lit(1)).alias("records"))


def grid_cell_density(distinct_records: DataFrame, cell_deg: float = 0.5) -> DataFrame:
    """Sites and units per grid cell, over records with valid coordinates."""
    lat, lon = F.col("AddressInfo.Latitude"), F.col("AddressInfo.Longitude")
    valid = distinct_records.where(valid_coordinates(lat, lon))
    c = connection_rows(valid, [grid_cell(lat, cell_deg).alias("cell_lat"),
                                grid_cell(lon, cell_deg).alias("cell_lon"), "ID"], outer=True)
    return c.groupBy("cell_lat", "cell_lon").agg(
        F.count_distinct("ID").alias("sites"), F.sum("q").cast("long").alias("units"))


def power_class_by_snapshot(records: DataFrame, rules=DEFAULT_SPEED_RULES) -> DataFrame:
    """Units per snapshot and speed class, identical rows of a snapshot once."""
    distinct = distinct_records(records)
    c = connection_rows(distinct, ["source_file"])
    g = c.groupBy("source_file", charging_speed("power_kw", "power_type", rules).alias("charging_speed")) \
        .agg(F.sum("q").cast("long").alias("units"))
    return g.where(F.col("units") > 0).select(snapshot_time("source_file").alias(SNAP),
                                              "charging_speed", "units")


def invalid_coordinates(records: DataFrame, zoned: DataFrame) -> DataFrame:
    """Sites whose coordinates are missing, zero, out of range, or in no zone.

    ``zoned`` is the time-zone assignment of the records' points."""
    lat, lon = F.col("AddressInfo.Latitude"), F.col("AddressInfo.Longitude")
    pts = records.select("ID", lat.alias("latitude"), lon.alias("longitude"))
    problem = (F.when(F.col("latitude").isNull() | F.col("longitude").isNull(), "missing")
               .when((F.col("latitude") == 0) & (F.col("longitude") == 0), "zero")
               .when(~F.col("latitude").between(-90.0, 90.0) | ~F.col("longitude").between(-180.0, 180.0),
                     "out_of_range"))
    flagged = pts.withColumn("problem", problem)
    bad = flagged.where(F.col("problem").isNotNull())
    rest = flagged.where(F.col("problem").isNull()).join(zoned, ["latitude", "longitude"], "left") \
        .where(F.col("timezone").isNull()).select("ID", "latitude", "longitude",
                                                  F.lit("no_zone").alias("problem"))
    return bad.unionByName(rest).distinct()


def operator_power_growth(records: DataFrame) -> DataFrame:
    """Installed units and power per operator and snapshot, with the change in
    power since the operator's previous snapshot.

    Identical rows of a snapshot count once.  The window runs per operator over
    its snapshots only, a group bounded by the number of landed files."""
    distinct = distinct_records(records.where(F.col("OperatorID").isNotNull()))
    c = connection_rows(distinct, ["source_file", "OperatorID"], outer=True)
    g = c.groupBy("source_file", "OperatorID").agg(
        F.sum("q").cast("long").alias("units"),
        unit_power_sum(F.col("q"), F.col("power_kw")).alias("total_kw"))
    g = g.withColumn(SNAP, snapshot_time("source_file"))
    w = Window.partitionBy("OperatorID").orderBy(SNAP, "source_file")
    prev = F.lag("total_kw").over(w)
    change = F.coalesce(F.col("total_kw"), F.lit(0)) - F.coalesce(prev, F.lit(0))
    return g.select(SNAP, "OperatorID", "units", "total_kw",
                    F.when(F.lag(SNAP).over(w).isNotNull(), change.cast(TOTAL_KW)).alias("kw_change"))


def charging_price_by_operator(records: DataFrame) -> DataFrame:
    """Prices per kWh that operators name in the free-text cost field: sites, those with a price and
    those that are free, then the range and exact median of prices above 0.

    Only "free" and amounts written as "$0.35/kWh" count, whatever the spacing and letter
    case; hourly fees and prose give no price."""
    amount = F.regexp_extract("UsageCost", r"(?i)\$\s*([0-9]+(?:\.[0-9]+)?)\s*/\s*kWh", 1)
    price = F.when(F.col("UsageCost").rlike(r"(?i)^\s*free\s*$"), 0.0).when(amount != "", amount.cast("double"))
    priced = records.where("ID IS NOT NULL").select("OperatorID", "ID", price.alias("price")).distinct()
    paid = F.when(F.col("price") > 0, F.col("price"))
    return priced.groupBy("OperatorID").agg(
        F.count_distinct("ID").alias("sites"),
        F.count_distinct(F.when(F.col("price").isNotNull(), F.col("ID"))).alias("priced_sites"),
        F.count_distinct(F.when(F.col("price") == 0, F.col("ID"))).alias("free_sites"),
        F.min(paid).alias("min_price"), F.percentile(paid, 0.5).alias("median_price"), F.max(paid).alias("max_price")) \
        .select("OperatorID", "sites", "priced_sites", "free_sites", "min_price", "median_price", "max_price")
