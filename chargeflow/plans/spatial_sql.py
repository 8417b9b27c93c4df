"""Reference SQL (DuckDB dialect) for the distance and overlap queries.

These compare every pair of points or operators directly: the brute-force
statement of what the grid joins and prefix filtering compute.  They are meant
for test-sized inputs.
"""

from chargeflow.plans.reports_sql import NEWEST_CTE, STATE_SQL, VALID_SQL
from chargeflow.plans.states import STATES

HAVERSINE_SQL = ("2 * 6371.0088 * asin(sqrt(least(1.0, pow(sin((radians({lat2}) - radians({lat1})) / 2), 2) "
                 "+ cos(radians({lat1})) * cos(radians({lat2})) * pow(sin((radians({lon2}) - radians({lon1})) / 2), 2))))")

POINTS_CTE = NEWEST_CTE + f""",
pts AS (SELECT DISTINCT ID, AddressInfo.Latitude AS latitude, AddressInfo.Longitude AS longitude
        FROM newest WHERE ID IS NOT NULL AND {VALID_SQL})"""

_D = HAVERSINE_SQL.format(lat1="a.latitude", lon1="a.longitude", lat2="b.latitude", lon2="b.longitude")

SITE_PAIRS_WITHIN_100M_SQL = "WITH " + POINTS_CTE + f"""
SELECT a.ID AS id_a, b.ID AS id_b, min({_D}) * 1000 AS distance_m
FROM pts a JOIN pts b ON a.ID < b.ID
WHERE {_D} <= 0.1 GROUP BY 1, 2"""

NEAREST_SITE_DISTANCE_SQL = "WITH " + POINTS_CTE + f""",
d AS (SELECT a.ID, a.latitude, a.longitude, b.ID AS other, {_D} AS km
      FROM pts a JOIN pts b ON a.ID <> b.ID)
SELECT p.ID, p.latitude, p.longitude, arg_min(d.other, (d.km, d.other)) AS nearest_id,
       min(d.km) AS distance_km
FROM pts p LEFT JOIN d USING (ID, latitude, longitude) GROUP BY 1, 2, 3"""

NEAREST_FAST_CHARGER_SQL = "WITH " + POINTS_CTE + f""",
fast_ids AS (
  SELECT DISTINCT ID FROM (SELECT ID, unnest(Connections) AS c FROM distinct_newest WHERE ID IS NOT NULL)
  WHERE regexp_replace(c.CurrentType.Title, 'AC \\(.*\\)', 'AC', 'g') = 'DC'
    AND TRY_CAST(CAST(c.PowerKW AS VARCHAR) AS DECIMAL(7, 2)) >= 50
    AND greatest(coalesce(c.Quantity, 1), 0) > 0
),
fast AS (SELECT * FROM pts WHERE ID IN (SELECT ID FROM fast_ids)),
d AS (SELECT a.ID, a.latitude, a.longitude, b.ID AS other, {_D} AS km FROM pts a, fast b)
SELECT p.ID, p.latitude, p.longitude, arg_min(d.other, (d.km, d.other)) AS fast_id,
       min(d.km) AS distance_km
FROM pts p LEFT JOIN d USING (ID, latitude, longitude) GROUP BY 1, 2, 3"""

DUPLICATE_SITE_LINKS_SQL = "WITH " + NEWEST_CTE + f""",
p AS (SELECT DISTINCT OperatorID, ID, AddressInfo.Latitude AS latitude, AddressInfo.Longitude AS longitude
      FROM newest WHERE ID IS NOT NULL AND OperatorID IS NOT NULL AND {VALID_SQL})
SELECT DISTINCT a.ID AS src, b.ID AS dst FROM p a JOIN p b
  ON a.OperatorID = b.OperatorID AND a.ID <> b.ID
WHERE {_D} <= 0.05"""

OPERATOR_CELL_OVERLAP_SQL = "WITH " + NEWEST_CTE + f""",
cells AS (SELECT DISTINCT OperatorID, floor(AddressInfo.Latitude * 2) / 2 AS cl, floor(AddressInfo.Longitude * 2) / 2 AS cn
          FROM newest WHERE OperatorID IS NOT NULL AND {VALID_SQL}),
sizes AS (SELECT OperatorID, count(*) AS n FROM cells GROUP BY 1 HAVING count(*) >= 5),
shared AS (SELECT a.OperatorID AS operator_a, b.OperatorID AS operator_b, count(*) AS shared_cells
           FROM cells a JOIN cells b ON a.cl = b.cl AND a.cn = b.cn AND a.OperatorID < b.OperatorID
           GROUP BY 1, 2)
SELECT s.operator_a, s.operator_b, s.shared_cells,
       s.shared_cells / (x.n + y.n - s.shared_cells) AS jaccard
FROM shared s JOIN sizes x ON s.operator_a = x.OperatorID JOIN sizes y ON s.operator_b = y.OperatorID
WHERE s.shared_cells / (x.n + y.n - s.shared_cells) >= 0.5"""


COVERAGE_GAPS_BY_CELL_SQL = f"""
SELECT floor(latitude * 2) / 2 AS cell_lat, floor(longitude * 2) / 2 AS cell_lon, count(DISTINCT ID) AS sites,
       min(distance_km) AS nearest_km
FROM ({NEAREST_FAST_CHARGER_SQL}) GROUP BY 1, 2 HAVING coalesce(min(distance_km) > 50, true)"""

_NAMES = ", ".join(f"('{code}', '{name.upper()}')" for code, name in STATES.items())

RESOLVE_SITE_STATE_SQL = "WITH " + NEWEST_CTE + f""",
names(code, name) AS (VALUES {_NAMES}),
sites AS (SELECT DISTINCT ID, AddressInfo.StateOrProvince AS raw_state, AddressInfo.Latitude AS latitude,
                 AddressInfo.Longitude AS longitude, {STATE_SQL} AS said, coalesce({VALID_SQL}, false) AS placed
          FROM newest WHERE ID IS NOT NULL),
spelled AS (SELECT s.*, coalesce(c.code, n.code) AS code,
                   CASE WHEN c.code IS NOT NULL THEN 'code' WHEN n.code IS NOT NULL THEN 'name' END AS method
            FROM sites s LEFT JOIN names c ON s.said = c.code LEFT JOIN names n ON s.said = n.name),
near AS (SELECT a.latitude, a.longitude, min(({_D}, b.code)) AS best
         FROM (SELECT DISTINCT latitude, longitude FROM spelled WHERE placed AND method IS NULL) a,
              (SELECT DISTINCT latitude, longitude, code FROM spelled WHERE placed AND method IS NOT NULL) b GROUP BY 1, 2)
SELECT s.ID, s.raw_state, s.latitude, s.longitude, coalesce(s.code, n.best[2]) AS state_code,
       CASE WHEN s.method IS NOT NULL THEN s.method WHEN n.best IS NOT NULL THEN 'nearest' END AS method,
       CASE WHEN s.method IS NULL THEN n.best[1] END AS distance_km
FROM spelled s LEFT JOIN near n ON s.method IS NULL AND s.latitude = n.latitude AND s.longitude = n.longitude"""
