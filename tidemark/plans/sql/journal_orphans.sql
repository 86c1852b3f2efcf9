WITH d AS (
  SELECT name AS dest_name,
         replace(replace(replace(to_base64(from_hex(sha256('projects/src-proj-41/databases/prod-db/documents/' || substr(name, strpos(name, '/documents/') + 11)))), '+', '-'), '/', '_'), '=', '') AS journal_key
  FROM dest_docs WHERE contains(name, '/documents/')
)
SELECT d.journal_key, CASE WHEN j.journal_key IS NULL THEN 'no_journal' ELSE 'null_hwm' END AS kind,
       d.dest_name AS name
FROM d LEFT JOIN hwm_journal j USING (journal_key)
WHERE j.journal_key IS NULL OR j.hwm_ns IS NULL
UNION ALL
SELECT j.journal_key, 'tombstone', NULL FROM hwm_journal j
WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.journal_key = j.journal_key)
