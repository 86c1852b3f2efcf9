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
)
SELECT metric, origin, count(*) AS n, sum(value) AS sum_value, min(value) AS min_value,
       max(value) AS max_value, sum(value) / count(*) AS mean_value,
       count(*) FILTER (WHERE value < 0) AS underflow,
       count(*) FILTER (WHERE value >= 0 AND value < 1000000000) AS bucket_0,
       count(*) FILTER (WHERE value >= 1000000000) AS overflow
FROM p WHERE metric IN ('lag_ms', 'potential_lag_ms') AND value IS NOT NULL GROUP BY 1, 2
