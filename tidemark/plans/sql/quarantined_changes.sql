WITH r AS (
  SELECT event_id, event_ns, arrival_ns, attempt, data IS NULL AS no_data,
         coalesce(data.value.name, data.old_value.name) IS NULL AS no_name
  FROM change_feed WHERE database = 'prod-db'
),
e AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY arrival_ns, attempt) AS rn,
           count(*) OVER (PARTITION BY event_id) AS deliveries FROM r) WHERE rn = 1
),
t AS (
  SELECT event_id, deliveries,
         CASE WHEN event_ns IS NULL THEN 'missing_event_time'
              WHEN event_ns > 1772431200000000000 AND no_data THEN 'no_data'
              WHEN event_ns > 1772431200000000000 AND no_name THEN 'no_document' END AS reason
  FROM e
)
SELECT event_id, reason, deliveries FROM t WHERE reason IS NOT NULL
