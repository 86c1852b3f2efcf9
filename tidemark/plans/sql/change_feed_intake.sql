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
)
SELECT event_id, event_ns, first_arrival_ns, deliveries, name, is_delete FROM e
