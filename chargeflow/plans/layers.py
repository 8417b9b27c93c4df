"""Bronze and silver table builders.

``bronze`` keeps every landed record and field and adds lineage.  The silver
builders normalise it into one row per site (location), one per connection
(EVSE) and one per physical unit (connector).  Joins are plain key equi-joins
with SQL semantics: NULL keys never match and repeated keys multiply rows, so
the tables reproduce the feed's duplicates faithfully instead of hiding them.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargeflow.functions import (
    feed_date,
    feed_time,
    join_address,
    normalize_power_type,
    phase_from_current_type,
    power_decimal,
    surrogate_id,
)
from chargeflow.operators import (
    add_null_columns,
    enrich,
    expand_by_quantity,
    explode_children,
    flatten_fields,
)
from chargeflow.operators.geo import assign_timezone
from chargeflow.schemas import CONNECTOR_COLUMNS, EVSE_COLUMNS, LOCATION_COLUMNS

BRONZE_TABLE = "bronze_poi"
LOCATION_TABLE = "charger_location"
EVSE_TABLE = "charger_evse"
CONNECTOR_TABLE = "charger_connector"
DEFAULT_SOURCE_NAME = "OCM_API"


def run_time(run_at: datetime | str | None) -> Column:
    """The run's ingest time, whole seconds.  Pass it explicitly to make a run
    reproducible; None takes the query start time."""
    if run_at is None:
        return F.date_trunc("second", F.current_timestamp())
    if isinstance(run_at, str):
        run_at = datetime.fromisoformat(run_at.replace("Z", "+00:00"))
    if run_at.tzinfo is None:
        run_at = run_at.replace(tzinfo=timezone.utc)
    return F.timestamp_seconds(F.lit(int(run_at.replace(microsecond=0).timestamp())))


def bronze(records: DataFrame, run_at: datetime | str | None = None,
           source_name: str = DEFAULT_SOURCE_NAME) -> DataFrame:
    """Every landed record and field; ``DateCreated`` parsed in place to
    ``created_timestamp``, then ``storage_path``, ``source_name``, ``ingest_timestamp``.

    ``records`` carries the file each row came from in ``source_file``, which
    becomes ``storage_path``."""
    fields = [c for c in records.columns if c != "source_file"]
    cols = [feed_time("DateCreated").alias("created_timestamp") if c == "DateCreated" else F.col(c)
            for c in fields]
    return records.select(
        *cols,
        F.col("source_file").alias("storage_path"),
        F.lit(source_name).alias("source_name"),
        run_time(run_at).alias("ingest_timestamp"),
    )


def silver_location(bronze_df: DataFrame, zones: DataFrame | None,
                    bronze_name: str = BRONZE_TABLE) -> DataFrame:
    """One flat row per bronze row (repeats and NULL IDs kept), with its time zone.

    With ``zones`` None the time-zone join is skipped and ``timezone`` is NULL.
    The zone join has one row per point, so it never changes the row set; jobs
    whose results do not read ``timezone`` (the device and connector tables,
    the gold views) skip it, which the optimizer cannot prove on its own."""
    a = "AddressInfo"
    flat = flatten_fields(bronze_df, {
        "location_id": F.col("ID").try_cast("int"),
        "operator_location_id": "UUID",
        "source_location_id": F.col("ID").cast("string"),
        "country_code": f"{a}.Country.ISOCode",
        "address": join_address(f"{a}.AddressLine1", f"{a}.AddressLine2"),
        "city": f"{a}.Town",
        "county": f"{a}.StateOrProvince",
        "postal_code": f"{a}.Postcode",
        "latitude": f"{a}.Latitude",
        "longitude": f"{a}.Longitude",
        "operator": "OperatorInfo.Title",
        "owning_company": "OperatorInfo.Title",
        "created": "created_timestamp",
        "modified": "ingest_timestamp",
        "processed": "ingest_timestamp",
        "commissioned": feed_date("DatePlanned"),
        "location_type": F.lit("PUBLIC"),
        "status": F.lit("active"),
        "source": F.lit(bronze_name),
    })
    flat = add_null_columns(flat, {"location_sub_type": "string", "name": "string",
                                   "decommissioned": "date"})
    if zones is None:
        return flat.withColumn("timezone", F.lit(None).cast("string")).select(*LOCATION_COLUMNS)
    zoned = assign_timezone(flat, zones)
    out = flat.join(zoned, ["latitude", "longitude"], "left")
    return out.select(*LOCATION_COLUMNS)


def silver_evse(bronze_df: DataFrame, location: DataFrame) -> DataFrame:
    """One row per connection of each bronze row, enriched from every location
    row of the same site ID.  Connections with quantity 0 or less are kept."""
    sites = bronze_df.select(F.col("ID").try_cast("int").alias("_site_id"),
                             F.col("UUID").alias("chargepoint_id"), "Connections")
    conns = explode_children(sites, "Connections", "c", keep=["_site_id", "chargepoint_id"]).select(
        "_site_id", "chargepoint_id",
        F.col("c.ID").try_cast("int").alias("evse_id"),
        F.col("c.ID").cast("string").alias("source_evse_id"),
    )
    conns = add_null_columns(conns, {"operator_evse_id": "string", "ocpi_evse_id": "string",
                                     "manufacturer": "string", "model": "string"})
    carried = ["location_id", "source", "latitude", "longitude", "created", "modified",
               "processed", "commissioned", "decommissioned"]
    loc = location.select(F.col("location_id").alias("_loc_key"), *carried)
    out = conns.join(loc, conns["_site_id"] == loc["_loc_key"], "left")
    return out.select(*EVSE_COLUMNS)


def connection_units(bronze_df: DataFrame) -> DataFrame:
    """One row per physical unit of each connection of each bronze row, with the
    connection's own attributes and its 1-based ``ordinal``."""
    conns = explode_children(bronze_df, "Connections", "c")
    units = expand_by_quantity(conns, F.col("c.Quantity"))
    return units.select(
        F.col("c.ID").alias("connection_id"),
        F.col("ordinal"),
        surrogate_id(F.col("c.ID"), F.col("ordinal")).alias("connector_id"),
        F.col("c.ID").try_cast("int").alias("evse_id"),
        F.col("c.ConnectionType.FormalName").alias("source_connector_id"),
        F.col("c.ConnectionTypeID").cast("string").alias("ocpi_connector_id"),
        F.col("c.ConnectionType.Title").alias("connector_type"),
        phase_from_current_type(F.col("c.CurrentTypeID")).alias("phase"),
        F.col("c.Voltage").try_cast("int").alias("voltage"),
        F.col("c.Amps").try_cast("int").alias("amperage"),
        power_decimal(F.col("c.PowerKW")).alias("power_kw"),
    )


def silver_connector(bronze_df: DataFrame, evse: DataFrame) -> DataFrame:
    """One row per physical unit, with the power type of every connection of the
    same ID across bronze and the audit columns of every EVSE row of that ID."""
    units = connection_units(bronze_df)
    types = bronze_df.select(F.explode("Connections").alias("c")).select(
        F.col("c.ID").alias("_type_key"),
        normalize_power_type(F.col("c.CurrentType.Title")).alias("power_type"))
    typed = units.join(types, units["connection_id"] == types["_type_key"], "left")
    audited = enrich(typed.drop("_type_key"), evse, "evse_id", "evse_id",
                     ["source", "created", "modified", "processed"])
    return add_null_columns(audited, {"operator_connector_id": "string"}).select(*CONNECTOR_COLUMNS)


def silver_tables(bronze_df: DataFrame, zones: DataFrame) -> dict[str, DataFrame]:
    """The location, EVSE and connector tables of one bronze table, by name."""
    evse = silver_evse(bronze_df, silver_location(bronze_df, None))
    return {LOCATION_TABLE: silver_location(bronze_df, zones), EVSE_TABLE: evse,
            CONNECTOR_TABLE: silver_connector(bronze_df, evse)}


def hierarchy(location: DataFrame, evse: DataFrame, connector: DataFrame) -> DataFrame:
    """Site to device to unit inner join: ``location_id`` then ``evse_id``.

    Sites and devices without a matching connector drop out; repeated keys
    multiply rows.  Column names stay unambiguous through ``l_``/``e_``/``c_``
    prefixes on the few names the tables share."""
    loc = location.select([F.col(c).alias(f"l_{c}") for c in location.columns])
    ev = evse.select([F.col(c).alias(f"e_{c}") for c in evse.columns])
    con = connector.select([F.col(c).alias(f"c_{c}") for c in connector.columns])
    j = loc.join(ev, loc["l_location_id"] == ev["e_location_id"], "inner")
    return j.join(con, j["e_evse_id"] == con["c_evse_id"], "inner")


def connector_units(distinct_records: DataFrame) -> DataFrame:
    """Physical units keyed safely by (site ID, connection ID, ordinal).

    Unlike the connector table, nothing is joined back by connection ID, so a
    connection ID shared by two sites cannot multiply rows, and the 64-bit IDs
    never overflow.  Records identical in every field should be passed once."""
    conns = distinct_records.select(F.col("ID").alias("location_id"), F.explode("Connections").alias("c"))
    units = expand_by_quantity(conns, F.col("c.Quantity"))
    return units.select(
        "location_id", F.col("c.ID").alias("evse_id"), "ordinal",
        normalize_power_type(F.col("c.CurrentType.Title")).alias("power_type"),
        phase_from_current_type(F.col("c.CurrentTypeID")).alias("phase"),
        power_decimal(F.col("c.PowerKW")).alias("power_kw"))
