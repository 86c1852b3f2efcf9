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
  SELECT replace(replace(replace(to_base64(from_hex(sha256(name))), '+', '-'), '/', '_'), '=', '') AS journal_key, version_ns AS v FROM (SELECT * FROM source_docs WHERE contains(name, '/documents/') AND NOT contains(name, '_SyncJournal'))
  UNION ALL
  SELECT replace(replace(replace(to_base64(from_hex(sha256(name))), '+', '-'), '/', '_'), '=', ''), event_ns FROM e WHERE event_ns > 1772431200000000000 AND name IS NOT NULL
),
mx AS (SELECT journal_key, max(v) AS mv FROM m GROUP BY 1)
SELECT coalesce(j.journal_key, mx.journal_key) AS journal_key,
       CASE WHEN mx.mv > coalesce(j.hwm_ns, 0) THEN mx.mv ELSE j.hwm_ns END AS hwm_ns
FROM hwm_journal j FULL OUTER JOIN mx ON j.journal_key = mx.journal_key
WHERE j.journal_key IS NOT NULL OR mx.mv > 0
