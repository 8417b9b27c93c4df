"""State codes of sites whatever their spelling, and sites placed far from the state they name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from chargeflow.functions import haversine_km, valid_coordinates
from chargeflow.plans.spatial import PLACE, nearest

# Postal codes of the states of the USA and the District of Columbia.
STATES = {
    "AL": "Alabama", "AK": "Alaska", "AZ": "Arizona", "AR": "Arkansas", "CA": "California", "CO": "Colorado",
    "CT": "Connecticut", "DE": "Delaware", "DC": "District of Columbia", "FL": "Florida", "GA": "Georgia",
    "HI": "Hawaii", "ID": "Idaho", "IL": "Illinois", "IN": "Indiana", "IA": "Iowa", "KS": "Kansas",
    "KY": "Kentucky", "LA": "Louisiana", "ME": "Maine", "MD": "Maryland", "MA": "Massachusetts", "MI": "Michigan",
    "MN": "Minnesota", "MS": "Mississippi", "MO": "Missouri", "MT": "Montana", "NE": "Nebraska", "NV": "Nevada",
    "NH": "New Hampshire", "NJ": "New Jersey", "NM": "New Mexico", "NY": "New York", "NC": "North Carolina",
    "ND": "North Dakota", "OH": "Ohio", "OK": "Oklahoma", "OR": "Oregon", "PA": "Pennsylvania",
    "RI": "Rhode Island", "SC": "South Carolina", "SD": "South Dakota", "TN": "Tennessee", "TX": "Texas",
    "UT": "Utah", "VT": "Vermont", "VA": "Virginia", "WA": "Washington", "WV": "West Virginia", "WI": "Wisconsin",
    "WY": "Wyoming",
}


def spelled_state(raw: Column) -> tuple[Column, Column]:
    """The state code that ``raw`` names, NULL if none, and whether it is the code itself.

    Letter case and outer white space do not matter."""
    said = F.upper(F.regexp_replace(raw, r"^\s+|\s+$", ""))
    by_name = F.create_map(*(F.lit(x) for code, name in STATES.items() for x in (name.upper(), code)))
    is_code = F.coalesce(said.isin(list(STATES)), F.lit(False))
    return F.when(is_code, said).otherwise(F.try_element_at(by_name, said)), is_code


def resolve_states(records: DataFrame) -> DataFrame:
    """Each distinct site, raw state and place with its ``state_code`` and the ``method`` that gave it.

    A code or full name counts whatever its letter case and outer white space.  Other
    sites take the code of the nearest site that has one, ``distance_km`` away; without
    valid coordinates, or when no site has a code, they have none."""
    sites = records.where("ID IS NOT NULL").select(
        "ID", F.col("AddressInfo.StateOrProvince").alias("raw_state"), F.col("AddressInfo.Latitude").alias("latitude"),
        F.col("AddressInfo.Longitude").alias("longitude")).distinct()
    code, is_code = spelled_state(F.col("raw_state"))
    spelled = sites.withColumn("state_code", code) \
        .withColumn("method", F.when(is_code, "code").when(F.col("state_code").isNotNull(), "name")).checkpoint()
    placed = spelled.where(valid_coordinates(F.col("latitude"), F.col("longitude")))
    labelled = placed.where("method IS NOT NULL").select(F.col("state_code").alias("ID"), *PLACE)
    open_places = placed.where("method IS NULL").select(F.lit(0).alias("ID"), *PLACE).distinct()
    found = nearest(open_places, labelled, exclude_same_id=False).where("target_id IS NOT NULL") \
        .select(*PLACE, "target_id", "distance_km")
    open_ = spelled.where("method IS NULL").drop("state_code", "method").join(found, PLACE, "left").select(
        *sites.columns, F.col("target_id").alias("state_code"),
        F.when(F.col("target_id").isNotNull(), "nearest").alias("method"), "distance_km")
    return spelled.where("method IS NOT NULL").withColumn("distance_km", F.lit(None).cast("double")).unionByName(open_)


def _medians(rows: DataFrame, axis: str) -> DataFrame:
    """The exact median of ``axis`` per state, the mean of the middle two for even counts.

    Values are counted in cells of a hundredth of a degree first, so only the cells
    around the middle are put in order, never a whole state."""
    cells = ["state_code", "cell"]
    values = rows.groupBy("state_code", axis).agg(F.count(F.lit(1)).alias("n")).withColumn("cell", F.floor(F.col(axis) * 100))
    state = Window.partitionBy("state_code")
    counts = values.groupBy(*cells).agg(F.sum("n").alias("here")) \
        .withColumn("before", F.sum("here").over(state.orderBy("cell")) - F.col("here")) \
        .withColumn("total", F.sum("here").over(state))
    counts = counts.select(*cells, "before", "here", F.expr("(total + 1) div 2").alias("low"), F.expr("(total + 2) div 2").alias("high"))
    middle = counts.where("before < high AND before + here >= low")
    last = F.col("before") + F.sum("n").over(Window.partitionBy(*cells).orderBy(axis))
    ranked = values.join(middle, cells).withColumn("last", last)

    def at(rank: str) -> Column:
        return F.max(F.when((F.col(rank) <= F.col("last")) & (F.col(rank) > F.col("last") - F.col("n")), F.col(axis)))

    return ranked.groupBy("state_code").agg(((at("low") + at("high")) / 2).alias(f"centre_{axis}"))


def repair_coordinates(records: DataFrame, max_km: float = 1000.0) -> DataFrame:
    """Sites that are not within ``max_km`` of the centre of the state they name, with a correction.

    The centre is the median latitude and longitude of the state's valid sites.  Exchanged
    values and lost signs are tried; of those that lead near the centre the nearest is
    proposed.  Where none does, ``repair`` and the new values are NULL."""
    code, _ = spelled_state(F.col("AddressInfo.StateOrProvince"))
    sites = records.select("ID", F.col("AddressInfo.Latitude").alias("latitude"), F.col("AddressInfo.Longitude").alias("longitude"),
                           code.alias("state_code")).dropna().distinct()
    valid = sites.where(valid_coordinates("latitude", "longitude"))
    centres = _medians(valid, "latitude").join(_medians(valid, "longitude"), "state_code")
    known = sites.join(F.broadcast(centres), "state_code", "left")  # at most one row per state

    def km(lat: Column, lon: Column) -> Column:
        """Distance to the centre where the place is plausible, else NULL."""
        away = haversine_km(lat, lon, F.col("centre_latitude"), F.col("centre_longitude"))
        return F.when(valid_coordinates(lat, lon) & (away <= max_km), away)

    lat, lon = F.col("latitude"), F.col("longitude")
    tried = {"swapped": (lon, lat), "longitude_sign": (lat, 0.0 - lon), "latitude_sign": (0.0 - lat, lon)}
    options = F.array(*(F.struct(km(*new).alias("km"), F.lit(k).alias("order"), F.lit(name).alias("repair"),
                                 new[0].alias("latitude"), new[1].alias("longitude")) for k, (name, new) in enumerate(tried.items())))
    best = F.array_min(F.filter(options, lambda o: o["km"].isNotNull()))
    return known.where(km(lat, lon).isNull()).withColumn("best", best).select(
        "ID", "latitude", "longitude", "state_code", "best.repair", F.col("best.latitude").alias("new_latitude"),
        F.col("best.longitude").alias("new_longitude"))
