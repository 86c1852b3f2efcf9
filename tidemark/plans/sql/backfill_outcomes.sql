WITH s AS (SELECT * FROM source_docs WHERE contains(name, '/documents/') AND NOT contains(name, '_SyncJournal'))
SELECT s.name, s.version_ns,
       CASE WHEN s.version_ns > coalesce(j.hwm_ns, 0) THEN 'WRITE' ELSE 'NOOP_WRITE' END AS op,
       coalesce(j.hwm_ns, 0) AS hwm
FROM s LEFT JOIN hwm_journal j ON j.journal_key = replace(replace(replace(to_base64(from_hex(sha256(s.name))), '+', '-'), '/', '_'), '=', '')
