"""Reference SQL (DuckDB dialect) for the recorded feed responses."""

CLASSIFIED_CTE = """
c AS (
  SELECT *, coalesce(status_code = 200 AND CASE
             WHEN NOT json_valid(body) THEN false
             ELSE json_type(body) = 'ARRAY' END,
           false) AS usable
  FROM api_responses
),
chosen AS (
  SELECT request_id, arg_max(response_id, attempt) AS response_id FROM c WHERE usable GROUP BY request_id
),
bodies AS (SELECT ch.request_id, ch.response_id, r.body, r.fetched_at
           FROM chosen ch JOIN api_responses r USING (response_id))"""

PARSE_API_RESPONSES_SQL = "WITH " + CLASSIFIED_CTE + """,
e AS (SELECT request_id, response_id, unnest(json_extract(body, '$[*]')) AS j,
             unnest(range(json_array_length(body)::BIGINT)) AS position FROM bodies)
SELECT request_id, response_id, position::INTEGER AS position,
       TRY_CAST(j->>'$.ID' AS BIGINT) AS ID, j->>'$.UUID' AS UUID,
       j->>'$.DateCreated' AS DateCreated, j->>'$.DatePlanned' AS DatePlanned,
       j->>'$.AddressInfo.StateOrProvince' AS state,
       TRY_CAST(j->>'$.AddressInfo.Latitude' AS DOUBLE) AS latitude,
       TRY_CAST(j->>'$.AddressInfo.Longitude' AS DOUBLE) AS longitude,
       j->>'$.OperatorInfo.Title' AS operator_title,
       CASE WHEN json_type(j, '$.Connections') = 'ARRAY'
            THEN json_array_length(j, '$.Connections')::INTEGER END AS connection_count
FROM e"""

API_FETCH_OUTCOMES_SQL = "WITH " + CLASSIFIED_CTE + """
SELECT c.request_id, count(*)::INTEGER AS attempts,
       count(*) FILTER (WHERE status_code <> 200)::INTEGER AS failed_attempts,
       arg_max(status_code, attempt)::INTEGER AS last_status, bool_or(usable) AS succeeded,
       coalesce(max(json_array_length(b.body)), 0)::BIGINT AS record_count
FROM c LEFT JOIN bodies b ON c.response_id = b.response_id
GROUP BY c.request_id"""

WRITE_LANDING_SNAPSHOT_SQL = "WITH " + CLASSIFIED_CTE + """,
e AS (SELECT unnest(json_extract(body, '$[*]')) AS j FROM bodies)
SELECT (SELECT strftime(max(timezone('UTC', fetched_at)), '%Y-%m-%dT%H_%M_%SZ') FROM c WHERE usable)
         AS snapshot_name,
       count(*) AS record_count, count(DISTINCT TRY_CAST(j->>'$.ID' AS BIGINT)) AS distinct_ids
FROM e"""
