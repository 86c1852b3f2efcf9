WITH r AS (
  SELECT event_id, event_ns, arrival_ns,
         coalesce(data.value.name, data.old_value.name) AS name,
         CASE WHEN data.value.name IS NOT NULL THEN false
              WHEN data.old_value.name IS NOT NULL THEN true END AS is_delete
  FROM change_feed WHERE database = 'prod-db' AND event_ns IS NOT NULL
),
e AS (
  SELECT event_id, any_value(name) AS name, any_value(is_delete) AS is_delete,
         any_value(event_ns) AS event_ns, min(arrival_ns) AS first_arrival_ns
  FROM r GROUP BY event_id
),
m AS (
  SELECT name, version_ns AS v, false AS del, 1772431320000000000 AS arr, 0 AS o, '' AS eid FROM source_docs
  WHERE contains(name, '/documents/') AND NOT contains(name, '_SyncJournal')
  UNION ALL
  SELECT name, event_ns, is_delete, first_arrival_ns, 1, event_id FROM e
  WHERE event_ns > 1772431200000000000 AND name IS NOT NULL
),
w AS (
  SELECT name, v, del FROM (
    SELECT *, row_number() OVER (PARTITION BY name ORDER BY v DESC, arr, o, eid) AS rn FROM m WHERE v > 0)
  WHERE rn = 1
),
a AS (SELECT max(v) AS as_of FROM w)
SELECT CASE WHEN strpos(name, '/documents/') > 0
            THEN split_part(substr(name, strpos(name, '/documents/') + 11), '/', 1) END AS root_collection,
       (a.as_of - v) // 3600000000000 AS age_hours,
       count(*) AS tombstones,
       make_timestamp(min(v) // 1000) AS oldest,
       make_timestamp(max(v) // 1000) AS newest
FROM w, a WHERE del GROUP BY 1, 2
