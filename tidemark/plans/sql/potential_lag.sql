WITH p AS (
  SELECT insert_id, timezone('UTC', ts) AS ts, metric,
         nullif(regexp_extract(message, 'source=([A-Za-z0-9_]+)', 1), '') AS origin,
         CASE WHEN metric = 'doc_count' THEN CAST(1 AS BIGINT)
              ELSE TRY_CAST(nullif(regexp_extract(message, 'lag=([0-9]+)', 1), '') AS BIGINT) END AS value
  FROM (SELECT *, CASE WHEN contains(message, 'MIGRATION_METRIC: doc_count ') THEN 'doc_count'
                       WHEN contains(message, 'MIGRATION_METRIC: lag_ms ') THEN 'lag_ms'
                       WHEN contains(message, 'MIGRATION_METRIC: potential_lag_ms ') THEN 'potential_lag_ms' END AS metric
        FROM function_logs WHERE resource_type = 'run_revision' AND service_name = 'replica-sink')
  WHERE metric IS NOT NULL
),
r AS (
  SELECT event_id, event_ns, arrival_ns, attempt,
         coalesce(data.value.name, data.old_value.name) AS name,
         CASE WHEN data.value.name IS NOT NULL THEN false
              WHEN data.old_value.name IS NOT NULL THEN true END AS is_delete,
         CASE WHEN data.value.name IS NOT NULL THEN data.value.fields END AS fields
  FROM change_feed WHERE database = 'prod-db' AND event_ns IS NOT NULL
),
e AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY arrival_ns, attempt) AS rn,
           min(arrival_ns) OVER (PARTITION BY event_id) AS first_arrival_ns
    FROM r) WHERE rn = 1
),
logged AS (
  SELECT date_trunc('minute', ts) + INTERVAL 1 MINUTE AS window_end, count(*) AS logged_n,
         avg(value) AS logged_mean_ms, max(value) AS logged_max_ms
  FROM p WHERE metric = 'potential_lag_ms' AND value IS NOT NULL GROUP BY 1
),
spans AS (
  SELECT event_ns, unnest(generate_series((event_ns + 59999999999) // 60000000000, (first_arrival_ns - 1) // 60000000000)) AS b
  FROM e WHERE first_arrival_ns > event_ns
),
pend AS (
  SELECT make_timestamp(b * 60000000) AS window_end, count(*) AS pending_changes,
         (b * 60000000000 - min(event_ns)) // 1000000 AS potential_lag_ms
  FROM spans GROUP BY b
)
SELECT coalesce(l.window_end, q.window_end) AS window_end, l.logged_n, l.logged_mean_ms, l.logged_max_ms,
       coalesce(q.pending_changes, 0) AS pending_changes, q.potential_lag_ms
FROM logged l FULL OUTER JOIN pend q ON l.window_end = q.window_end
