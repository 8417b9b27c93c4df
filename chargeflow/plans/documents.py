"""The network as nested documents: one per site, with its devices and their connectors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargeflow.functions import (
    feed_date,
    join_address,
    normalize_power_type,
    phase_from_current_type,
    power_decimal,
    unit_count,
)
from chargeflow.operators import latest_per_key
from chargeflow.operators.geo import assign_timezone

SITE_FIELDS = ["country_code", "address", "city", "county", "postal_code", "latitude", "longitude"]


def _connectors(c: Column) -> Column:
    """One element per physical unit of a connection, numbered from 1."""
    unit = [c["ConnectionType"]["Title"].alias("connector_type"),
            normalize_power_type(c["CurrentType"]["Title"]).alias("power_type"),
            phase_from_current_type(c["CurrentTypeID"]).alias("phase"), c["Voltage"].try_cast("int").alias("voltage"),
            c["Amps"].try_cast("int").alias("amperage"), power_decimal(c["PowerKW"]).alias("power_kw")]
    units = F.array_repeat(F.lit(0), unit_count(c["Quantity"]).cast("int"))
    return F.transform(units, lambda _, i: F.struct((i + 1).alias("ordinal"), *unit))


def location_documents(records: DataFrame, zones: DataFrame) -> DataFrame:
    """One document per site ID, from its record with the latest status update.

    Of several such records the one with the smallest document counts.  Devices and connectors
    stay inside their site, so IDs that recur at other sites bring nothing in.  Sites
    without connections have an empty list, and so have devices without units."""
    a = "AddressInfo"
    fields = {"country_code": F.col(f"{a}.Country.ISOCode"), "address": join_address(f"{a}.AddressLine1", f"{a}.AddressLine2"),
              "city": F.col(f"{a}.Town"), "county": F.col(f"{a}.StateOrProvince"), "postal_code": F.col(f"{a}.Postcode"),
              "latitude": F.col(f"{a}.Latitude"), "longitude": F.col(f"{a}.Longitude"),
              "operator": F.col("OperatorInfo.Title"), "commissioned": feed_date("DatePlanned"),
              "evses": F.transform(F.coalesce("Connections", F.array()), lambda c: F.struct(
                  c["ID"].alias("evse_id"), _connectors(c).alias("connectors")))}
    made = records.where("ID IS NOT NULL").select(F.col("ID").alias("location_id"), "DateLastStatusUpdate",
                                                  F.struct(*(v.alias(k) for k, v in fields.items())).alias("document"))
    # The time zone follows from the place, so it can be added to the chosen documents alone.
    smallest = made.groupBy("location_id", "DateLastStatusUpdate").agg(F.min("document").alias("document"))
    sites = latest_per_key(smallest, ["location_id"], "DateLastStatusUpdate", ["document"]).select("location_id", "document.*")
    return sites.join(assign_timezone(sites, zones), ["latitude", "longitude"], "left").select(
        "location_id", *SITE_FIELDS, "timezone", "operator", "commissioned", "evses")
