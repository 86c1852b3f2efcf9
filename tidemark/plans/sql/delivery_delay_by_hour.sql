WITH r AS (
  SELECT event_id, event_ns, arrival_ns, attempt, data IS NULL AS no_data,
         coalesce(data.value.name, data.old_value.name) AS name,
         CASE WHEN data.value.name IS NOT NULL THEN false
              WHEN data.old_value.name IS NOT NULL THEN true END AS is_delete
  FROM change_feed WHERE database = 'prod-db' AND event_ns IS NOT NULL
),
e AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY arrival_ns, attempt) AS rn,
           count(*) OVER (PARTITION BY event_id) AS deliveries,
           min(arrival_ns) OVER (PARTITION BY event_id) AS first_arrival_ns
    FROM r) WHERE rn = 1
),
d AS (
  SELECT date_trunc('hour', make_timestamp(((event_ns) - (((event_ns) % 1000) + 1000) % 1000) // 1000)) AS hour_start,
         ((first_arrival_ns - event_ns) - (((first_arrival_ns - event_ns) % 1000000) + 1000000) % 1000000) // 1000000 AS delay_ms FROM e
),
o AS (
  SELECT *, row_number() OVER (PARTITION BY hour_start ORDER BY delay_ms) - 1 AS pos,
         count(*) OVER (PARTITION BY hour_start) AS n FROM d
)
SELECT hour_start, n,
       max(delay_ms) FILTER (WHERE pos = n // 2) AS p50_ms,
       max(delay_ms) FILTER (WHERE pos = (n * 99) // 100) AS p99_ms,
       max(delay_ms) FILTER (WHERE pos = n - 1) AS max_ms,
       count(*) FILTER (WHERE delay_ms >= 600000) AS late
FROM o GROUP BY hour_start, n
