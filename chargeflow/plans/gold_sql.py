"""Reference SQL (DuckDB dialect) for the gold views and silver reports.

Each statement builds the silver tables from the feed tables (see
:mod:`chargeflow.plans.silver_sql`) and then states the view's result.
DuckDB's decimal average is a double, so the mean power is computed exactly in
hundredths and rounded half up to six places, as Spark's decimal average is.
"""

from chargeflow.plans.silver_sql import CONNECTOR_CTE, EVSE_CTE, LOCATION_CTE

HIERARCHY = """
  FROM location l JOIN evse e ON l.location_id = e.location_id
  JOIN connector c ON e.evse_id = c.evse_id"""

# The classes as a table of bounds: the first that holds a power, in kW, names its class.
# Powers have two decimals, so "above 150" begins at 150.01.
SPEED_BOUNDS = """(VALUES
    (1, 0, 2, NULL, 'Ultra Low Power'), (2, 3, 6, NULL, 'Low Power'), (3, 7, 43, 'AC', 'Slow'),
    (4, -1e9, 49, 'DC', 'Slow'), (5, 50, 100, NULL, 'Fast'), (6, 101, 150, NULL, 'Rapid (Ultra Fast)'),
    (7, 150.01, 350, NULL, 'Ultra Rapid (High Power)'),
    (8, 350.01, 1e12, NULL, 'Ultra Rapid+ (Kelvin’s definition)')
  ) AS bounds(place, low, high, only_type, label)"""

SPEED_CLASS_SQL = "if({kw} IS NULL, 'Unknown Power', (SELECT arg_min(label, place) FROM " + SPEED_BOUNDS + """
    WHERE {kw} >= low AND {kw} <= high AND (only_type IS NULL OR only_type = {pt})))"""

CHARGER_MASTER_INFO_SQL = "WITH " + CONNECTOR_CTE + """
SELECT l.location_id, l.operator_location_id, l.location_type, l.location_sub_type,
       l.name AS location_name, l.country_code, l.city, l.county, l.postal_code, l.latitude,
       l.longitude, l.status, l.operator, l.owning_company, e.evse_id, e.manufacturer, e.model,
       c.connector_id, c.connector_type, c.power_type, c.power_kw, l.commissioned,
       l.decommissioned""" + HIERARCHY

CHARGER_COUNT_BY_STATE_SQL = "WITH " + CONNECTOR_CTE + """
SELECT l.county AS state, c.power_type, count(c.connector_id) AS charger_count""" + HIERARCHY + """
GROUP BY l.county, c.power_type"""

CLASSIFY_CHARGING_SPEED_SQL = "WITH " + CONNECTOR_CTE + f"""
SELECT connector_id, power_type, power_kw,
       {SPEED_CLASS_SQL.format(kw='power_kw', pt='power_type')} AS charging_speed
FROM connector"""

CHARGER_POWER_DISTRIBUTION_SQL = "WITH " + CONNECTOR_CTE + f"""
SELECT {SPEED_CLASS_SQL.format(kw='power_kw', pt='power_type')} AS charging_speed,
       count(connector_id) AS charger_count
FROM connector GROUP BY 1"""

CHARGING_STATIONS_OVER_TIME_SQL = "WITH " + LOCATION_CTE + """
SELECT commissioned, count(location_id) AS stations_commissioned
FROM location WHERE commissioned IS NOT NULL GROUP BY commissioned ORDER BY commissioned"""

CUMULATIVE_STATIONS_OVER_TIME_SQL = "WITH " + LOCATION_CTE + """,
per_day AS (
  SELECT commissioned, count(location_id) AS stations_commissioned
  FROM location WHERE commissioned IS NOT NULL GROUP BY commissioned
)
SELECT commissioned, stations_commissioned,
       CAST(sum(stations_commissioned) OVER (ORDER BY commissioned) AS BIGINT) AS cumulative_stations
FROM per_day ORDER BY commissioned"""

KEY_METRICS_SQL = "WITH " + CONNECTOR_CTE + """,
joined AS (SELECT l.location_id, l.operator, c.power_kw""" + HIERARCHY + """),
totals AS (
  SELECT count(DISTINCT location_id) AS stations, count(DISTINCT operator) AS operators,
         CAST(sum(CAST(power_kw * 100 AS HUGEINT)) AS HUGEINT) AS hundredths,
         count(power_kw) AS n
  FROM joined
)
SELECT stations AS total_charging_stations,
       CASE WHEN n > 0 THEN CAST(
         CAST(sign(hundredths) * ((abs(hundredths) * 20000 + n) // (2 * n)) AS DECIMAL(18, 0))
         * CAST(0.000001 AS DECIMAL(7, 6)) AS DECIMAL(11, 6)) END AS average_connector_power,
       operators AS unique_operators
FROM totals"""

POWER_KW_HISTOGRAM_SQL = "WITH " + CONNECTOR_CTE + """
SELECT power_kw, count(*) AS connector_count FROM connector GROUP BY power_kw"""

SPEED_CLASS_BY_STATE_SQL = "WITH " + CONNECTOR_CTE + f"""
SELECT l.county AS state, {SPEED_CLASS_SQL.format(kw='c.power_kw', pt='c.power_type')} AS charging_speed,
       count(c.connector_id) AS charger_count""" + HIERARCHY + """
GROUP BY ALL"""

COMMISSIONING_BY_MONTH_AND_STATE_SQL = "WITH " + LOCATION_CTE + """
SELECT CAST(date_trunc('month', commissioned) AS DATE) AS month, county AS state,
       count(location_id) AS stations
FROM location WHERE commissioned IS NOT NULL GROUP BY ALL"""

SITES_PER_TIMEZONE_SQL = "WITH " + LOCATION_CTE + """
SELECT timezone, count(*) AS sites, count(DISTINCT location_id) AS distinct_sites
FROM location GROUP BY timezone"""

ORPHAN_EVSE_SQL = "WITH " + EVSE_CTE + """
SELECT evse_id, chargepoint_id FROM evse WHERE location_id IS NULL"""

FULL_REFRESH_SQL = "WITH " + CONNECTOR_CTE + """
SELECT 'bronze_poi' AS table_name, count(*) AS row_count FROM bronze
UNION ALL SELECT 'charger_location', count(*) FROM location
UNION ALL SELECT 'charger_evse', count(*) FROM evse
UNION ALL SELECT 'charger_connector', count(*) FROM connector"""

PUBLISH_GOLD_VIEWS_SQL = "WITH " + CONNECTOR_CTE + """,
hier AS (SELECT l.location_id""" + HIERARCHY + """)
SELECT 'charger_master_info' AS view_name, (SELECT count(*) FROM hier) AS row_count
UNION ALL SELECT 'charger_count_by_state',
  (SELECT count(*) FROM (SELECT DISTINCT l.county, c.power_type""" + HIERARCHY + """))
UNION ALL SELECT 'charger_power_distribution',
  (SELECT count(*) FROM (SELECT DISTINCT """ + SPEED_CLASS_SQL.format(kw='power_kw', pt='power_type') + """ FROM connector))
UNION ALL SELECT 'charging_stations_over_time',
  (SELECT count(DISTINCT commissioned) FROM location)
UNION ALL SELECT 'key_metrics', 1"""
