WITH writes AS (
    SELECT commit_id, commit_ns, origin, unnest(range(len(writes)))::INT AS pos, unnest(writes) AS w
    FROM (SELECT DISTINCT ON (commit_id) * FROM commit_log)
), named AS (
    SELECT commit_id, pos, commit_ns, origin, w.name AS name, w.source_ns AS source_ns, coalesce(w.is_delete, false) AS is_delete
    FROM writes WHERE w.name IS NOT NULL AND w.source_ns IS NOT NULL
), ordered AS (
    SELECT *, coalesce(max(source_ns) OVER earlier, 0) AS newest_ns,
           row_number() OVER (PARTITION BY name ORDER BY commit_ns, commit_id, pos) AS place
    FROM named
    WINDOW earlier AS (PARTITION BY name ORDER BY commit_ns, commit_id, pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), holders AS (
    SELECT name, source_ns, arg_min(is_delete, place) AS is_delete FROM ordered GROUP BY ALL
)
SELECT o.commit_id, o.pos, o.origin, o.name, o.source_ns, o.newest_ns, NOT o.is_delete AND coalesce(h.is_delete, false) AS revived
FROM ordered o LEFT JOIN holders h ON o.name = h.name AND o.newest_ns = h.source_ns
WHERE o.source_ns <= o.newest_ns
