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
live AS (
  SELECT *, replace(replace(replace(to_base64(from_hex(sha256(name))), '+', '-'), '/', '_'), '=', '') AS journal_key FROM e
  WHERE event_ns > 1772431200000000000 AND name IS NOT NULL
),
lab AS (
  SELECT live.*, greatest(coalesce(j.hwm_ns, 0), coalesce(max(event_ns) OVER (
           PARTITION BY name ORDER BY first_arrival_ns, event_id
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)) AS h
  FROM live LEFT JOIN hwm_journal j USING (journal_key)
),
ops AS (
  SELECT event_id, name, event_ns AS version_ns, first_arrival_ns, h AS hwm_before,
         CASE WHEN is_delete THEN CASE WHEN event_ns > h THEN 'DELETE' ELSE 'NOOP_DELETE' END
              ELSE CASE WHEN event_ns > h THEN 'WRITE' ELSE 'NOOP_WRITE' END END AS op
  FROM lab
)
SELECT event_id, name, version_ns, op, hwm_before FROM ops
UNION ALL
SELECT event_id, name, event_ns, 'NOOP_TIMEDELAY', NULL FROM e WHERE event_ns <= 1772431200000000000
