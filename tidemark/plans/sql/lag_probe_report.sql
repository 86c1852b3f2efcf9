WITH f AS (
  SELECT cycle_id, doc_id, version_ns // 1000000 - written_ns // 1000000 AS lag_ms FROM (
    SELECT *, row_number() OVER (PARTITION BY cycle_id, doc_id ORDER BY poll_seq) AS rn FROM lag_probes)
  WHERE rn = 1
),
g AS (
  SELECT cycle_id, lag_ms FROM f WHERE lag_ms IS NOT NULL
  UNION ALL SELECT NULL, lag_ms FROM f WHERE lag_ms IS NOT NULL
),
o AS (
  SELECT cycle_id, lag_ms, row_number() OVER (PARTITION BY cycle_id ORDER BY lag_ms) - 1 AS pos,
         count(*) OVER (PARTITION BY cycle_id) AS n FROM g
)
SELECT cycle_id, n,
       max(lag_ms) FILTER (WHERE pos = n // 2) AS p50,
       max(lag_ms) FILTER (WHERE pos = (n * 90) // 100) AS p90,
       max(lag_ms) FILTER (WHERE pos = (n * 99) // 100) AS p99,
       max(lag_ms) FILTER (WHERE pos = n - 1) AS p100
FROM o GROUP BY cycle_id, n
