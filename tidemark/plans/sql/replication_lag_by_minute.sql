WITH r AS (
  SELECT event_id, event_ns, arrival_ns, attempt,
         coalesce(data.value.name, data.old_value.name) AS name,
         CASE WHEN data.value.name IS NOT NULL THEN false
              WHEN data.old_value.name IS NOT NULL THEN true END AS is_delete
  FROM change_feed WHERE database = 'prod-db' AND event_ns IS NOT NULL
),
e AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY arrival_ns, attempt) AS rn,
           min(arrival_ns) OVER (PARTITION BY event_id) AS first_arrival_ns
    FROM r) WHERE rn = 1
),
live AS (
  SELECT *, replace(replace(replace(to_base64(from_hex(sha256(name))), '+', '-'), '/', '_'), '=', '') AS journal_key
  FROM e WHERE event_ns > 1772431200000000000 AND name IS NOT NULL
),
lab AS (
  SELECT live.*, greatest(coalesce(j.hwm_ns, 0), coalesce(max(event_ns) OVER (
           PARTITION BY name ORDER BY first_arrival_ns, event_id
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)) AS h
  FROM live LEFT JOIN hwm_journal j USING (journal_key)
),
l AS (
  SELECT date_trunc('minute', make_timestamp(first_arrival_ns // 1000)) AS minute,
         first_arrival_ns // 1000000 - event_ns // 1000000 AS lag_ms
  FROM lab WHERE event_ns > h
),
o AS (
  SELECT minute, lag_ms, row_number() OVER (PARTITION BY minute ORDER BY lag_ms) - 1 AS pos,
         count(*) OVER (PARTITION BY minute) AS n FROM l
)
SELECT minute, n,
       max(lag_ms) FILTER (WHERE pos = n // 2) AS p50,
       max(lag_ms) FILTER (WHERE pos = (n * 99) // 100) AS p99,
       max(lag_ms) FILTER (WHERE pos = n - 1) AS p100
FROM o GROUP BY minute, n
