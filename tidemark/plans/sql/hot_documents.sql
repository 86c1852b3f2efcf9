WITH a AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT event_id, database, event_ns, coalesce(data.value.name, data.old_value.name) AS name,
           CASE WHEN data.value.name IS NOT NULL THEN false
                WHEN data.old_value.name IS NOT NULL THEN true END AS is_delete,
           row_number() OVER (PARTITION BY event_id ORDER BY arrival_ns, attempt) AS rn
    FROM change_feed) WHERE rn = 1
),
c AS (
  SELECT name, count(*) AS changes, count(*) FILTER (WHERE is_delete) AS deletes,
         min(event_ns) AS first_event_ns, max(event_ns) AS last_event_ns
  FROM a WHERE database = 'prod-db' AND name IS NOT NULL GROUP BY 1
)
SELECT name, CAST(row_number() OVER (ORDER BY changes DESC, name) AS INTEGER) AS rank, changes, deletes,
       first_event_ns, last_event_ns
FROM c QUALIFY rank <= 20
