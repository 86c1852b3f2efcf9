WITH s AS (SELECT * FROM source_docs WHERE contains(name, '/documents/') AND NOT contains(name, '_SyncJournal'))
SELECT s.name, s.version_ns, j.hwm_ns
FROM s JOIN hwm_journal j ON j.journal_key = replace(replace(replace(to_base64(from_hex(sha256(s.name))), '+', '-'), '/', '_'), '=', '')
WHERE j.hwm_ns IS NOT NULL AND j.hwm_ns >= s.version_ns
  AND NOT EXISTS (SELECT 1 FROM dest_docs d
                  WHERE d.name = 'projects/dst-proj-07/databases/replica-db/documents/' || substr(s.name, strpos(s.name, '/documents/') + 11))
