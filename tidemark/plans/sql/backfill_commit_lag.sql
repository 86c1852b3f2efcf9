WITH log AS (SELECT DISTINCT commit_id, commit_ns, writes FROM commit_log WHERE origin = 'backfill'),
w AS (SELECT commit_id, commit_ns, unnest(writes) AS w, unnest(range(len(writes))) AS pos FROM log)
SELECT commit_id, pos, w.name AS name, 'backfill' AS origin,
       CAST(floor(commit_ns::DECIMAL(38, 6) / 1000000) - floor(w.source_ns::DECIMAL(38, 6) / 1000000) AS BIGINT) AS lag_ms
FROM w WHERE w.name IS NOT NULL AND w.source_ns IS NOT NULL
