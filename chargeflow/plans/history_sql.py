"""Reference SQL (DuckDB dialect) for the snapshot-history reports and tables.

Statements over ``poi_records`` (and ``landing_files`` where a listing is
needed), independent of the Spark code; the tests compare the two.  Where the
choice among tied records is left open, the tests compare only the determined
columns.
"""

from chargeflow.plans.silver_sql import FEED_TIME_SQL, SNAPSHOTS_CTE

SNAPSHOT_AT_SQL = ("strptime(regexp_extract({c}, '(\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}_\\d{{2}}_\\d{{2}}Z)[^/]*$', 1), "
                   "'%Y-%m-%dT%H_%M_%SZ')")

SNAPSHOT_INDEX_CTE = f"""
snap AS (
  SELECT source_file, {SNAPSHOT_AT_SQL.format(c='source_file')} AS snapshot_at,
         row_number() OVER (ORDER BY {SNAPSHOT_AT_SQL.format(c='source_file')}, source_file) AS idx
  FROM (SELECT DISTINCT source_file FROM poi_records)
)"""

USED_CTE = """
used AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY source_file, ID
                                 ORDER BY DateLastStatusUpdate DESC NULLS LAST) AS rn
    FROM poi_records WHERE ID IS NOT NULL)
  WHERE rn = 1
)"""

UNITS_OF_SQL = "list_sum([greatest(coalesce(x.Quantity, 1), 0) for x in coalesce({c}, [])])"

SNAPSHOT_INVENTORY_SQL = f"""
WITH d AS (SELECT *, count(*) AS n FROM poi_records GROUP BY ALL)
SELECT source_file, {SNAPSHOT_AT_SQL.format(c='source_file')} AS snapshot_at,
       sum(n)::BIGINT AS records, count(DISTINCT ID) AS distinct_sites,
       sum(CASE WHEN ID IS NULL THEN n ELSE 0 END)::BIGINT AS null_id_records,
       (sum(n) - count(*))::BIGINT AS repeated_rows,
       sum(n * coalesce(len(Connections), 0))::BIGINT AS connections,
       sum(n * coalesce({UNITS_OF_SQL.format(c='Connections')}, 0))::BIGINT AS units
FROM d GROUP BY source_file"""

DEDUPLICATE_SNAPSHOT_RECORDS_SQL = "WITH " + USED_CTE + """,
counts AS (SELECT source_file, ID, count(*) AS record_count FROM poi_records
           WHERE ID IS NOT NULL GROUP BY ALL)
SELECT u.source_file, u.ID, u.UUID, u.OperatorID, u.DateLastStatusUpdate, c.record_count
FROM used u JOIN counts c USING (source_file, ID)"""

DUPLICATE_RECORD_REPORT_SQL = """
WITH d AS (SELECT *, count(*) AS n FROM poi_records WHERE ID IS NOT NULL GROUP BY ALL)
SELECT source_file, ID, sum(n)::BIGINT AS records, count(*) AS distinct_records,
       count(*) > 1 AS conflicting
FROM d GROUP BY source_file, ID HAVING sum(n) >= 2"""

FILL_FIELDS_SQL = [
    ("ID", "ID"), ("UUID", "UUID"), ("OperatorID", "OperatorID"), ("DateCreated", "DateCreated"),
    ("DatePlanned", "DatePlanned"), ("AddressInfo", "AddressInfo"),
    ("AddressInfo.StateOrProvince", "AddressInfo.StateOrProvince"),
    ("AddressInfo.Postcode", "AddressInfo.Postcode"), ("AddressInfo.Latitude", "AddressInfo.Latitude"),
    ("OperatorInfo", "OperatorInfo"), ("Connections", "Connections"),
]

FIELD_FILL_RATES_SQL = "\nUNION ALL\n".join(
    f"SELECT source_file, '{name}' AS field, count(*) AS rows, count({expr}) AS non_null, "
    f"count({expr}) / count(*) AS fill_rate FROM poi_records GROUP BY source_file"
    for name, expr in FILL_FIELDS_SQL)

PRESENCE_CTE = SNAPSHOT_INDEX_CTE + """,
pres AS (
  SELECT DISTINCT p.source_file, p.ID, s.snapshot_at, s.idx
  FROM poi_records p JOIN snap s USING (source_file) WHERE p.ID IS NOT NULL
)"""

REMOVED_SITES_SQL = "WITH " + PRESENCE_CTE + """
SELECT ID, max(snapshot_at) AS last_seen_at, count(*)::INTEGER AS snapshots_present
FROM pres GROUP BY ID HAVING max(idx) < (SELECT max(idx) FROM snap)"""

SITE_CHURN_PER_SNAPSHOT_SQL = "WITH " + PRESENCE_CTE + """
SELECT s.snapshot_at,
  (SELECT count(*) FROM pres p WHERE p.idx = s.idx
     AND NOT EXISTS (SELECT 1 FROM pres q WHERE q.ID = p.ID AND q.idx < s.idx)) AS new_sites,
  (SELECT count(*) FROM pres p WHERE p.idx = s.idx
     AND NOT EXISTS (SELECT 1 FROM pres q WHERE q.ID = p.ID AND q.idx = s.idx - 1)
     AND EXISTS (SELECT 1 FROM pres q WHERE q.ID = p.ID AND q.idx < s.idx - 1)) AS returning_sites,
  (SELECT count(*) FROM pres p WHERE p.idx = s.idx - 1
     AND NOT EXISTS (SELECT 1 FROM pres q WHERE q.ID = p.ID AND q.idx = s.idx)) AS removed_sites
FROM snap s"""

OPERATOR_SITE_TREND_SQL = f"""
SELECT {SNAPSHOT_AT_SQL.format(c='source_file')} AS snapshot_at, OperatorID, count(DISTINCT ID) AS sites
FROM poi_records GROUP BY source_file, OperatorID"""

CONNECTION_CHANGE_LOG_SQL = "WITH " + USED_CTE + f""",
elems AS (
  SELECT source_file, ID, unnest(Connections) AS c,
         unnest(generate_series(1, len(Connections))) AS pos
  FROM used
),
firsts AS (
  SELECT source_file, ID, c.ID AS connection_id, arg_min(c.PowerKW, pos) AS kw,
         arg_min(c.Quantity, pos) AS q, {SNAPSHOT_AT_SQL.format(c='source_file')} AS snapshot_at
  FROM elems WHERE c.ID IS NOT NULL GROUP BY source_file, ID, c.ID
),
seq AS (
  SELECT *, lag(kw) OVER w AS old_kw, lag(q) OVER w AS old_q,
         lag(snapshot_at) OVER w AS prev_at
  FROM firsts WINDOW w AS (PARTITION BY ID, connection_id ORDER BY snapshot_at, source_file)
)
SELECT ID, connection_id, snapshot_at, old_kw AS old_power_kw, kw AS new_power_kw,
       old_q AS old_quantity, q AS new_quantity
FROM seq WHERE prev_at IS NOT NULL
  AND (old_kw IS DISTINCT FROM kw OR old_q IS DISTINCT FROM q)"""

SNAPSHOT_DIFF_SQL = "WITH " + SNAPSHOT_INDEX_CTE + """,
ends AS (SELECT max(idx) AS new_idx FROM snap),
old_c AS (SELECT DISTINCT p.* EXCLUDE (source_file, DateLastStatusUpdate)
          FROM poi_records p JOIN snap s USING (source_file)
          WHERE s.idx = (SELECT new_idx - 1 FROM ends) AND p.ID IS NOT NULL),
new_c AS (SELECT DISTINCT p.* EXCLUDE (source_file, DateLastStatusUpdate)
          FROM poi_records p JOIN snap s USING (source_file)
          WHERE s.idx = (SELECT new_idx FROM ends) AND p.ID IS NOT NULL),
ids AS (SELECT ID FROM old_c UNION SELECT ID FROM new_c),
cmp AS (
  SELECT i.ID,
         EXISTS (SELECT 1 FROM old_c o WHERE o.ID = i.ID) AS in_old,
         EXISTS (SELECT 1 FROM new_c n WHERE n.ID = i.ID) AS in_new,
         EXISTS (SELECT 1 FROM (SELECT * FROM old_c o WHERE o.ID = i.ID
                                EXCEPT SELECT * FROM new_c n WHERE n.ID = i.ID)) OR
         EXISTS (SELECT 1 FROM (SELECT * FROM new_c n WHERE n.ID = i.ID
                                EXCEPT SELECT * FROM old_c o WHERE o.ID = i.ID)) AS differs
  FROM ids i
)
SELECT ID, CASE WHEN NOT in_old THEN 'added' WHEN NOT in_new THEN 'removed' ELSE 'changed' END AS change_type
FROM cmp WHERE NOT in_old OR NOT in_new OR differs"""

LOCATION_UPSERT_LATEST_SQL = "WITH " + USED_CTE + "," + SNAPSHOT_INDEX_CTE + """,
u AS (SELECT u.*, s.snapshot_at, s.idx FROM used u JOIN snap s USING (source_file)),
per_id AS (SELECT ID, min(snapshot_at) AS first_seen_at, max(snapshot_at) AS last_seen_at,
                  max(idx) AS last_idx FROM u GROUP BY ID)
SELECT p.ID, u.UUID, u.OperatorID, u.OperatorInfo.Title AS operator_title,
       u.AddressInfo.StateOrProvince AS state, u.AddressInfo.Latitude AS latitude,
       u.AddressInfo.Longitude AS longitude, p.first_seen_at, p.last_seen_at,
       p.last_idx = (SELECT max(idx) FROM snap) AS in_latest
FROM per_id p JOIN u ON u.ID = p.ID AND u.idx = p.last_idx"""

# Records of one snapshot and ID that share the greatest update time count together:
# their set of contents is compared, and the smallest one gives the values.
LOCATION_HISTORY_SCD2_SQL = "WITH " + SNAPSHOT_INDEX_CTE + """,
latest AS (
  SELECT source_file, ID,
         md5(CAST(ROW(UUID, OperatorID, UsageTypeID, StatusTypeID, UsageCost, GeneralComments,
                      NumberOfPoints, DateCreated, DatePlanned, AddressInfo, OperatorInfo,
                      Connections) AS VARCHAR)) AS content,
         UUID, OperatorID, OperatorInfo.Title AS operator_title,
         AddressInfo.StateOrProvince AS state, AddressInfo.Latitude AS latitude,
         AddressInfo.Longitude AS longitude, len(Connections)::INTEGER AS connection_count
  FROM poi_records WHERE ID IS NOT NULL
  QUALIFY rank() OVER (PARTITION BY source_file, ID ORDER BY DateLastStatusUpdate DESC NULLS LAST) = 1
),
contents AS (SELECT source_file, ID, list_sort(list(DISTINCT content)) AS contents FROM latest GROUP BY ALL),
smallest AS (
  SELECT * EXCLUDE (content) FROM latest
  QUALIFY row_number() OVER (
    PARTITION BY source_file, ID
    ORDER BY UUID NULLS FIRST, OperatorID NULLS FIRST, operator_title NULLS FIRST, state NULLS FIRST,
             latitude NULLS FIRST, longitude NULLS FIRST, connection_count NULLS FIRST) = 1
),
u AS (
  SELECT m.* EXCLUDE (source_file), s.snapshot_at, s.idx, c.contents AS content
  FROM smallest m JOIN contents c USING (source_file, ID) JOIN snap s USING (source_file)
),
marked AS (
  SELECT *, CASE WHEN lag(idx) OVER w = idx - 1 AND lag(content) OVER w = content THEN 0 ELSE 1 END AS starts
  FROM u WINDOW w AS (PARTITION BY ID ORDER BY idx)
),
numbered AS (SELECT *, sum(starts) OVER (PARTITION BY ID ORDER BY idx) AS version FROM marked),
versions AS (
  SELECT ID, version, min(idx) AS first_idx, max(idx) AS last_idx,
         arg_min(UUID, idx) AS UUID, arg_min(OperatorID, idx) AS OperatorID,
         arg_min(operator_title, idx) AS operator_title, arg_min(state, idx) AS state,
         arg_min(latitude, idx) AS latitude, arg_min(longitude, idx) AS longitude,
         arg_min(connection_count, idx) AS connection_count
  FROM numbered GROUP BY ID, version
)
SELECT v.ID, f.snapshot_at AS valid_from, t.snapshot_at AS valid_to, t.snapshot_at IS NULL AS is_current,
       v.UUID, v.OperatorID, v.operator_title, v.state, v.latitude, v.longitude, v.connection_count
FROM versions v JOIN snap f ON f.idx = v.first_idx LEFT JOIN snap t ON t.idx = v.last_idx + 1"""

CONNECTOR_UNITS_MERGE_SQL = "WITH " + SNAPSHOT_INDEX_CTE + """,
newest AS (SELECT DISTINCT p.* FROM poi_records p JOIN snap s USING (source_file)
           WHERE s.idx = (SELECT max(idx) FROM snap) AND p.ID IS NOT NULL),
elems AS (SELECT ID, unnest(Connections) AS c FROM newest),
units AS (SELECT ID, c, unnest(generate_series(1, greatest(coalesce(c.Quantity, 1), 0))) AS ordinal
          FROM elems WHERE c.ID IS NOT NULL)
SELECT ID AS location_id, c.ID AS evse_id, ordinal::INTEGER AS ordinal,
       any_value(TRY_CAST(CAST(c.PowerKW AS VARCHAR) AS DECIMAL(7, 2))) AS power_kw,
       any_value(c.ConnectionType.Title) AS connector_type
FROM units GROUP BY 1, 2, 3"""

BRONZE_HISTORY_BACKFILL_SQL = "WITH " + SNAPSHOTS_CTE + f"""
SELECT r.source_file AS storage_path, r.ID, r.UUID,
       {FEED_TIME_SQL.format(c='r.DateCreated')} AS created_timestamp
FROM poi_records r JOIN snapshots s ON r.source_file = s.path"""

EVSE_STATUS_CHANGES_SQL = "WITH " + USED_CTE + f""",
elems AS (
  SELECT source_file, ID, unnest(Connections) AS c,
         unnest(generate_series(1, len(Connections))) AS pos
  FROM used
),
firsts AS (
  SELECT source_file, ID, c.ID AS connection_id, arg_min(c.StatusTypeID, pos) AS status,
         {SNAPSHOT_AT_SQL.format(c='source_file')} AS snapshot_at
  FROM elems WHERE c.ID IS NOT NULL GROUP BY source_file, ID, c.ID
),
seq AS (
  SELECT *, lag(status) OVER w AS old_status, lag(snapshot_at) OVER w AS prev_at
  FROM firsts WINDOW w AS (PARTITION BY ID, connection_id ORDER BY snapshot_at, source_file)
)
SELECT ID, connection_id, snapshot_at, old_status, status AS new_status
FROM seq WHERE prev_at IS NOT NULL AND old_status IS DISTINCT FROM status"""

OPERATOR_POWER_GROWTH_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM poi_records WHERE OperatorID IS NOT NULL),
ops AS (SELECT DISTINCT source_file, OperatorID FROM d),
e AS (SELECT source_file, OperatorID, unnest(Connections) AS c FROM d),
u AS (SELECT source_file, OperatorID,
             TRY_CAST(CAST(c.PowerKW AS VARCHAR) AS DECIMAL(7, 2)) AS power_kw,
             unnest(generate_series(1, greatest(coalesce(c.Quantity, 1), 0))) AS ordinal
      FROM e),
g AS (SELECT o.source_file, o.OperatorID, count(u.ordinal) AS units,
             CAST(sum(u.power_kw) AS DECIMAL(17, 2)) AS total_kw
      FROM ops o LEFT JOIN u ON o.source_file = u.source_file AND o.OperatorID = u.OperatorID
      GROUP BY 1, 2),
s AS (SELECT *, {SNAPSHOT_AT_SQL.format(c='source_file')} AS snapshot_at FROM g)
SELECT snapshot_at, OperatorID, units, total_kw,
       CASE WHEN lag(snapshot_at) OVER w IS NOT NULL
            THEN CAST(coalesce(total_kw, 0) - coalesce(lag(total_kw) OVER w, 0) AS DECIMAL(17, 2)) END
         AS kw_change
FROM s WINDOW w AS (PARTITION BY OperatorID ORDER BY snapshot_at, source_file)"""

SNAPSHOT_VOLUME_DROPS_SQL = f"""
WITH f AS (
  SELECT source_file, {SNAPSHOT_AT_SQL.format(c='source_file')} AS snapshot_at, count(*) AS records,
         count(DISTINCT ID) AS distinct_sites
  FROM poi_records GROUP BY source_file
),
d AS (
  SELECT *, lag(records) OVER w AS pr, lag(distinct_sites) OVER w AS ps
  FROM f WINDOW w AS (ORDER BY snapshot_at, source_file)
),
r AS (
  SELECT source_file, snapshot_at, records, distinct_sites,
         CASE WHEN pr > 0 THEN (pr - records) / pr END AS record_drop,
         CASE WHEN ps > 0 THEN (ps - distinct_sites) / ps END AS site_drop
  FROM d
)
SELECT * FROM r WHERE record_drop > 0.1 OR site_drop > 0.1"""
