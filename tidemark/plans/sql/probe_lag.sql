WITH f AS (
  SELECT cycle_id, doc_id, version_ns // 1000000 - written_ns // 1000000 AS lag_ms FROM (
    SELECT *, row_number() OVER (PARTITION BY cycle_id, doc_id ORDER BY poll_seq) AS rn FROM lag_probes)
  WHERE rn = 1
)
SELECT cycle_id, count(*) AS received, count(lag_ms) AS with_lag, count(*) = 100 AS complete,
       max(lag_ms) AS max_lag_ms
FROM f GROUP BY 1
