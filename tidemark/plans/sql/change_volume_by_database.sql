WITH a AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT event_id, database, event_ns, coalesce(data.value.name, data.old_value.name) AS name,
           CASE WHEN data.value.name IS NOT NULL THEN false
                WHEN data.old_value.name IS NOT NULL THEN true END AS is_delete,
           row_number() OVER (PARTITION BY event_id ORDER BY arrival_ns, attempt) AS rn
    FROM change_feed) WHERE rn = 1
)
SELECT database, CASE WHEN event_ns IS NOT NULL THEN date_trunc('hour', make_timestamp(((event_ns) - (((event_ns) % 1000) + 1000) % 1000) // 1000)) END AS hour_start,
       count(*) AS events, count(*) FILTER (WHERE is_delete = false) AS upserts,
       count(*) FILTER (WHERE is_delete = true) AS deletes, count(*) FILTER (WHERE is_delete IS NULL) AS unusable
FROM a GROUP BY 1, 2
