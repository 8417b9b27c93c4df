"""Reference SQL (DuckDB dialect) for the single-snapshot reports.

Units are generated one row per unit here (the Spark code uses weighted sums),
so the two formulations check each other.
"""

from chargeflow.plans.gold_sql import SPEED_CLASS_SQL
from chargeflow.plans.history_sql import SNAPSHOT_AT_SQL
from chargeflow.plans.silver_sql import FEED_TIME_SQL, SNAPSHOTS_CTE, zone_lookup_cte

NEWEST_CTE = SNAPSHOTS_CTE + """,
newest AS (SELECT r.* FROM poi_records r JOIN latest l ON r.source_file = l.path),
distinct_newest AS (SELECT DISTINCT * FROM newest)"""

CANON_SQL = "upper(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'))"
STATE_SQL = CANON_SQL.format(c="AddressInfo.StateOrProvince")
VALID_SQL = ("(AddressInfo.Latitude IS NOT NULL AND AddressInfo.Longitude IS NOT NULL "
             "AND AddressInfo.Latitude BETWEEN -90 AND 90 AND AddressInfo.Longitude BETWEEN -180 AND 180 "
             "AND NOT (AddressInfo.Latitude = 0 AND AddressInfo.Longitude = 0))")

# One row per physical unit of the distinct newest records.
UNITS_CTE = NEWEST_CTE + """,
elems AS (SELECT d.*, unnest(d.Connections) AS c FROM distinct_newest d),
units AS (
  SELECT e.*, unnest(generate_series(1, greatest(coalesce(e.c.Quantity, 1), 0))) AS ordinal,
         TRY_CAST(CAST(e.c.PowerKW AS VARCHAR) AS DECIMAL(7, 2)) AS power_kw,
         regexp_replace(e.c.CurrentType.Title, 'AC \\(.*\\)', 'AC', 'g') AS power_type
  FROM elems e
)"""

VALIDATE_SNAPSHOT_RECORDS_SQL = "WITH " + NEWEST_CTE + f""",
counted AS (SELECT *, count(*) OVER (PARTITION BY ID) AS id_rows FROM newest)
SELECT ID, UUID, 'null_id' AS rule FROM counted WHERE ID IS NULL
UNION ALL SELECT ID, UUID, 'bad_created' FROM counted WHERE {FEED_TIME_SQL.format(c='DateCreated')} IS NULL
UNION ALL SELECT ID, UUID, 'bad_planned' FROM counted
  WHERE DatePlanned IS NOT NULL AND {FEED_TIME_SQL.format(c='DatePlanned')} IS NULL
UNION ALL SELECT ID, UUID, 'bad_coordinates' FROM counted WHERE NOT coalesce({VALID_SQL}, false)
UNION ALL SELECT ID, UUID, 'no_connections' FROM counted WHERE coalesce(len(Connections), 0) = 0
UNION ALL SELECT ID, UUID, 'duplicate_id' FROM counted WHERE ID IS NOT NULL AND id_rows >= 2"""

CONNECTION_ID_CONFLICTS_SQL = "WITH " + NEWEST_CTE + """,
e AS (SELECT ID, unnest(Connections).ID AS cid FROM newest WHERE ID IS NOT NULL)
SELECT cid AS connection_id, count(DISTINCT ID) AS site_count, min(ID) AS min_site_id,
       max(ID) AS max_site_id
FROM e WHERE cid IS NOT NULL GROUP BY cid HAVING count(DISTINCT ID) >= 2"""

CONNECTOR_ID_COLLISIONS_SQL = "WITH " + NEWEST_CTE + """,
e AS (SELECT unnest(Connections) AS c FROM newest),
u AS (SELECT DISTINCT c.ID AS cid,
             unnest(generate_series(1, greatest(coalesce(c.Quantity, 1), 0))) AS ordinal
      FROM e WHERE c.ID IS NOT NULL),
k AS (SELECT DISTINCT cid, ordinal, CAST(cid AS VARCHAR) || CAST(ordinal AS VARCHAR) AS connector_key FROM u)
SELECT connector_key, count(*) AS pairs,
       CAST(connector_key AS HUGEINT) <= 2147483647 AS fits_int
FROM k GROUP BY connector_key HAVING count(*) >= 2"""

CONNECTIONS_WITHOUT_UNITS_SQL = "WITH " + NEWEST_CTE + """,
e AS (SELECT ID, unnest(Connections) AS c FROM newest)
SELECT ID, c.ID AS connection_id, c.Quantity AS quantity FROM e
WHERE c.Quantity IS NOT NULL AND c.Quantity <= 0"""

LOCATIONS_WITHOUT_CONNECTIONS_SQL = "WITH " + NEWEST_CTE + """
SELECT DISTINCT ID, CASE WHEN Connections IS NULL THEN 'null_list' ELSE 'empty_list' END AS reason
FROM newest WHERE Connections IS NULL OR len(Connections) = 0"""

NUMBER_OF_POINTS_MISMATCH_SQL = "WITH " + NEWEST_CTE + """,
n AS (SELECT ID, NumberOfPoints,
             coalesce(list_sum([greatest(coalesce(x.Quantity, 1), 0) for x in Connections]), 0) AS units
      FROM newest)
SELECT ID, NumberOfPoints AS number_of_points, units::BIGINT AS units FROM n
WHERE NumberOfPoints IS NOT NULL AND NumberOfPoints <> units"""

STALE_STATUS_SITES_SQL = "WITH " + NEWEST_CTE + f""",
s AS (SELECT {SNAPSHOT_AT_SQL.format(c='path')} AS snap FROM latest),
r AS (SELECT DISTINCT ID, {FEED_TIME_SQL.format(c='DateLastStatusUpdate')} AS last_update
      FROM newest WHERE ID IS NOT NULL)
SELECT ID, last_update,
       CAST(floor((epoch(snap) - epoch(last_update)) / 86400) AS INTEGER) AS age_days
FROM r, s WHERE last_update IS NULL OR last_update < snap - INTERVAL 180 DAY"""

STATE_VALUE_VARIANTS_SQL = "WITH " + NEWEST_CTE + f""",
raw AS (SELECT AddressInfo.StateOrProvince AS raw_state, count(*) AS records FROM newest GROUP BY 1)
SELECT raw_state, {CANON_SQL.format(c='raw_state')} AS canonical_state, records,
       count(*) OVER (PARTITION BY {CANON_SQL.format(c='raw_state')}) AS variants
FROM raw"""

OPERATOR_TITLE_VARIANTS_SQL = """
SELECT OperatorInfo.ID AS operator_id, count(DISTINCT OperatorInfo.Title) AS titles,
       min(OperatorInfo.Title) AS first_title, max(OperatorInfo.Title) AS last_title
FROM poi_records WHERE OperatorInfo.ID IS NOT NULL GROUP BY 1
HAVING count(DISTINCT OperatorInfo.Title) >= 2"""

OPERATOR_SUMMARY_SQL = "WITH " + UNITS_CTE + """,
sites AS (SELECT OperatorID, count(DISTINCT ID) AS sites FROM distinct_newest GROUP BY 1),
conns AS (SELECT OperatorID, count(*) AS connections FROM elems GROUP BY 1),
u AS (SELECT OperatorID, count(*) AS units, CAST(sum(power_kw) AS DECIMAL(17, 2)) AS total_kw,
             count(*) FILTER (WHERE power_type = 'DC') AS dc_units FROM units GROUP BY 1)
SELECT s.OperatorID, s.sites, coalesce(c.connections, 0) AS connections,
       coalesce(u.units, 0) AS units, u.total_kw, coalesce(u.dc_units, 0) AS dc_units
FROM sites s LEFT JOIN conns c ON s.OperatorID IS NOT DISTINCT FROM c.OperatorID
LEFT JOIN u ON s.OperatorID IS NOT DISTINCT FROM u.OperatorID"""

TOP_OPERATORS_BY_UNITS_SQL = "WITH " + UNITS_CTE + """,
per_op AS (SELECT OperatorID, count(*) AS units FROM units WHERE OperatorID IS NOT NULL GROUP BY 1),
ranked AS (SELECT CAST(rank() OVER (ORDER BY units DESC) AS INTEGER) AS rank, OperatorID, units FROM per_op)
SELECT * FROM ranked WHERE rank <= 10"""

TOP_CITIES_PER_STATE_SQL = "WITH " + NEWEST_CTE + f""",
t AS (SELECT {STATE_SQL} AS state, {CANON_SQL.format(c='AddressInfo.Town')} AS town, ID FROM newest),
g AS (SELECT state, town, count(DISTINCT ID) AS sites FROM t
      WHERE state IS NOT NULL AND town IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY state ORDER BY sites DESC) AS INTEGER) AS rank FROM g)
SELECT state, town, sites, rank FROM r WHERE rank <= 3"""

CONNECTOR_TYPE_MIX_BY_STATE_SQL = "WITH " + UNITS_CTE + f"""
SELECT {STATE_SQL} AS state, c.ConnectionType.Title AS connector_type, count(*) AS units
FROM units GROUP BY 1, 2"""

POWER_CAPACITY_BY_STATE_SQL = "WITH " + UNITS_CTE + f""",
sites AS (SELECT {STATE_SQL} AS state, count(DISTINCT ID) AS sites FROM distinct_newest GROUP BY 1),
u AS (SELECT {STATE_SQL} AS state, count(*) AS units, CAST(sum(power_kw) AS DECIMAL(17, 2)) AS total_kw,
             count(*) FILTER (WHERE power_type = 'DC' AND power_kw >= 50) AS dc_fast_units
      FROM units GROUP BY 1)
SELECT s.state, s.sites, coalesce(u.units, 0) AS units, u.total_kw,
       coalesce(u.dc_fast_units, 0) AS dc_fast_units,
       CASE WHEN coalesce(u.units, 0) > 0 THEN u.dc_fast_units / u.units END AS dc_fast_share
FROM sites s LEFT JOIN u ON s.state IS NOT DISTINCT FROM u.state"""

STATUS_MIX_BY_STATE_SQL = "WITH " + NEWEST_CTE + f"""
SELECT {STATE_SQL} AS state, StatusTypeID, count(DISTINCT ID) AS sites, count(*) AS records
FROM newest GROUP BY 1, 2"""

GRID_CELL_DENSITY_SQL = "WITH " + UNITS_CTE + f""",
cells AS (SELECT floor(AddressInfo.Latitude * 2) / 2 AS cell_lat, floor(AddressInfo.Longitude * 2) / 2 AS cell_lon,
                 count(DISTINCT ID) AS sites FROM distinct_newest WHERE {VALID_SQL} GROUP BY 1, 2),
u AS (SELECT floor(AddressInfo.Latitude * 2) / 2 AS cell_lat, floor(AddressInfo.Longitude * 2) / 2 AS cell_lon,
             count(*) AS units FROM units WHERE {VALID_SQL} GROUP BY 1, 2)
SELECT c.cell_lat, c.cell_lon, c.sites, coalesce(u.units, 0) AS units
FROM cells c LEFT JOIN u USING (cell_lat, cell_lon)"""

POWER_CLASS_BY_SNAPSHOT_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM poi_records),
e AS (SELECT source_file, unnest(Connections) AS c FROM d),
u AS (SELECT source_file, TRY_CAST(CAST(c.PowerKW AS VARCHAR) AS DECIMAL(7, 2)) AS power_kw,
             regexp_replace(c.CurrentType.Title, 'AC \\(.*\\)', 'AC', 'g') AS power_type,
             unnest(generate_series(1, greatest(coalesce(c.Quantity, 1), 0))) AS ordinal
      FROM e)
SELECT {SNAPSHOT_AT_SQL.format(c='source_file')} AS snapshot_at,
       {SPEED_CLASS_SQL.format(kw='power_kw', pt='power_type')} AS charging_speed, count(*) AS units
FROM u GROUP BY source_file, 2"""

INVALID_COORDINATES_SQL = "WITH " + NEWEST_CTE + "," + zone_lookup_cte(
    "SELECT DISTINCT AddressInfo.Latitude AS lat, AddressInfo.Longitude AS lon FROM newest "
    "WHERE AddressInfo.Latitude IS NOT NULL AND AddressInfo.Longitude IS NOT NULL") + """,
p AS (SELECT ID, AddressInfo.Latitude AS latitude, AddressInfo.Longitude AS longitude FROM newest),
flagged AS (
  SELECT p.*, CASE
      WHEN latitude IS NULL OR longitude IS NULL THEN 'missing'
      WHEN latitude = 0 AND longitude = 0 THEN 'zero'
      WHEN latitude NOT BETWEEN -90 AND 90 OR longitude NOT BETWEEN -180 AND 180 THEN 'out_of_range'
      WHEN z.timezone IS NULL THEN 'no_zone' END AS problem
  FROM p LEFT JOIN point_zone z ON p.latitude = z.lat AND p.longitude = z.lon
)
SELECT DISTINCT ID, latitude, longitude, problem FROM flagged WHERE problem IS NOT NULL"""

CONNECTOR_UNITS_SQL = "WITH " + UNITS_CTE + """
SELECT ID AS location_id, c.ID AS evse_id, ordinal::INTEGER AS ordinal, power_type,
       CASE WHEN c.CurrentTypeID = 20 THEN 3 ELSE 1 END AS phase, power_kw
FROM units"""


CHARGING_PRICE_BY_OPERATOR_SQL = "WITH " + NEWEST_CTE + """,
said AS (SELECT OperatorID, ID, lower(regexp_replace(UsageCost, '\\s', '', 'g')) AS dense, UsageCost FROM newest WHERE ID IS NOT NULL),
priced AS (SELECT DISTINCT OperatorID, ID, CASE WHEN regexp_matches(lower(UsageCost), '^\\s*free\\s*$') THEN 0.0 ELSE TRY_CAST(
             nullif(regexp_extract(dense, '\\$([0-9]+(\\.[0-9]+)?)/kwh', 1), '') AS DOUBLE) END AS price FROM said)
SELECT OperatorID, count(DISTINCT ID) AS sites, count(DISTINCT ID) FILTER (price IS NOT NULL) AS priced_sites,
       count(DISTINCT ID) FILTER (price = 0) AS free_sites, min(price) FILTER (price > 0) AS min_price,
       median(price) FILTER (price > 0) AS median_price, max(price) FILTER (price > 0) AS max_price
FROM priced GROUP BY 1"""
