"""Declared schemas: the feed's site record and the published silver tables.

The feed is nested JSON.  Reading it against a declared schema keeps the
silver tables' types independent of what a particular snapshot happens to
contain (an all-NULL field would otherwise be inferred as a string).
"""

from __future__ import annotations

from pyspark.sql import types as T

COUNTRY = T.StructType([
    T.StructField("ID", T.LongType()),
    T.StructField("ISOCode", T.StringType()),
    T.StructField("Title", T.StringType()),
])

ADDRESS_INFO = T.StructType([
    T.StructField("ID", T.LongType()),
    T.StructField("Title", T.StringType()),
    T.StructField("AddressLine1", T.StringType()),
    T.StructField("AddressLine2", T.StringType()),
    T.StructField("Town", T.StringType()),
    T.StructField("StateOrProvince", T.StringType()),
    T.StructField("Postcode", T.StringType()),
    T.StructField("CountryID", T.LongType()),
    T.StructField("Country", COUNTRY),
    T.StructField("Latitude", T.DoubleType()),
    T.StructField("Longitude", T.DoubleType()),
    T.StructField("AccessComments", T.StringType()),
])

OPERATOR_INFO = T.StructType([
    T.StructField("ID", T.LongType()),
    T.StructField("Title", T.StringType()),
    T.StructField("WebsiteURL", T.StringType()),
])

CONNECTION_TYPE = T.StructType([
    T.StructField("ID", T.LongType()),
    T.StructField("FormalName", T.StringType()),
    T.StructField("Title", T.StringType()),
])

CURRENT_TYPE = T.StructType([
    T.StructField("ID", T.LongType()),
    T.StructField("Title", T.StringType()),
])

CONNECTION = T.StructType([
    T.StructField("ID", T.LongType()),
    T.StructField("ConnectionTypeID", T.LongType()),
    T.StructField("ConnectionType", CONNECTION_TYPE),
    T.StructField("StatusTypeID", T.LongType()),
    T.StructField("LevelID", T.LongType()),
    T.StructField("Amps", T.DoubleType()),
    T.StructField("Voltage", T.DoubleType()),
    T.StructField("PowerKW", T.DoubleType()),
    T.StructField("CurrentTypeID", T.LongType()),
    T.StructField("CurrentType", CURRENT_TYPE),
    T.StructField("Quantity", T.LongType()),
])

# One site object of the feed, as the REST endpoint sends it.
SITE = T.StructType([
    T.StructField("ID", T.LongType()),
    T.StructField("UUID", T.StringType()),
    T.StructField("OperatorID", T.LongType()),
    T.StructField("UsageTypeID", T.LongType()),
    T.StructField("StatusTypeID", T.LongType()),
    T.StructField("UsageCost", T.StringType()),
    T.StructField("GeneralComments", T.StringType()),
    T.StructField("NumberOfPoints", T.LongType()),
    T.StructField("DateCreated", T.StringType()),
    T.StructField("DateLastStatusUpdate", T.StringType()),
    T.StructField("DatePlanned", T.StringType()),
    T.StructField("AddressInfo", ADDRESS_INFO),
    T.StructField("OperatorInfo", OPERATOR_INFO),
    T.StructField("Connections", T.ArrayType(CONNECTION)),
])

SITE_ARRAY = T.ArrayType(SITE)

# A landed record: the site object plus the snapshot file it came from.
RECORD = T.StructType([T.StructField("source_file", T.StringType())] + list(SITE.fields))

LISTING = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modification_time", T.TimestampType()),
    T.StructField("size_bytes", T.LongType()),
])

LOCATION_COLUMNS = [
    "location_id", "operator_location_id", "source_location_id", "location_type",
    "location_sub_type", "name", "country_code", "address", "city", "county",
    "postal_code", "latitude", "longitude", "timezone", "status", "operator",
    "owning_company", "source", "created", "modified", "processed", "commissioned",
    "decommissioned",
]

EVSE_COLUMNS = [
    "evse_id", "location_id", "source", "source_evse_id", "operator_evse_id",
    "ocpi_evse_id", "chargepoint_id", "manufacturer", "model", "latitude", "longitude",
    "created", "modified", "processed", "commissioned", "decommissioned",
]

CONNECTOR_COLUMNS = [
    "connector_id", "evse_id", "source", "source_connector_id", "operator_connector_id",
    "ocpi_connector_id", "connector_type", "power_type", "phase", "voltage", "amperage",
    "power_kw", "created", "modified", "processed",
]

POWER_DECIMAL = T.DecimalType(7, 2)
