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
m AS (
  SELECT name, version_ns AS v, false AS del, 1772431320000000000 AS arr, 0 AS o, CAST(NULL AS VARCHAR) AS event_id,
         'backfill' AS origin
  FROM (SELECT * FROM source_docs WHERE contains(name, '/documents/') AND NOT contains(name, '_SyncJournal'))
  UNION ALL
  SELECT name, event_ns, is_delete, first_arrival_ns, 1, event_id, 'live'
  FROM e WHERE event_ns > 1772431200000000000 AND name IS NOT NULL
),
lab AS (
  SELECT *, coalesce(max(v) OVER (PARTITION BY name ORDER BY arr, o, event_id
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS h
  FROM m
),
ops AS (
  SELECT origin, CASE WHEN del THEN CASE WHEN v > h THEN 'DELETE' ELSE 'NOOP_DELETE' END
                      ELSE CASE WHEN v > h THEN 'WRITE' ELSE 'NOOP_WRITE' END END AS op FROM lab
  UNION ALL SELECT 'live', 'NOOP_TIMEDELAY' FROM e WHERE event_ns <= 1772431200000000000
)
SELECT origin, op, count(*) AS n FROM ops GROUP BY 1, 2
