WITH p AS (
  SELECT insert_id, timezone('UTC', ts) AS ts, metric,
         nullif(regexp_extract(message, 'source=([A-Za-z0-9_]+)', 1), '') AS origin,
         CASE WHEN metric = 'doc_count' THEN nullif(regexp_extract(message, 'op=([A-Za-z0-9_]+)', 1), '') END AS op,
         CASE WHEN metric = 'doc_count' THEN CAST(1 AS BIGINT)
              ELSE TRY_CAST(nullif(regexp_extract(message, 'lag=([0-9]+)', 1), '') AS BIGINT) END AS value
  FROM (SELECT *, CASE WHEN contains(message, 'MIGRATION_METRIC: doc_count ') THEN 'doc_count'
                       WHEN contains(message, 'MIGRATION_METRIC: lag_ms ') THEN 'lag_ms'
                       WHEN contains(message, 'MIGRATION_METRIC: potential_lag_ms ') THEN 'potential_lag_ms' END AS metric
        FROM function_logs WHERE resource_type = 'run_revision' AND service_name = 'replica-sink')
  WHERE metric IS NOT NULL
),
w AS (
  SELECT date_trunc('minute', ts) - to_minutes(k) AS window_start, op
  FROM p, range(0, 5) AS t(k) WHERE metric = 'doc_count' AND origin = 'live' AND op IS NOT NULL
)
SELECT window_start, op, count(*) / 300.0 AS ops_per_second FROM w GROUP BY 1, 2
