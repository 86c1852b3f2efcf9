WITH s AS (
  SELECT timezone('UTC', ts) AS ts, metric, series, job_name, database_id, value FROM metric_samples
),
x AS (
  SELECT ts, value, lag(value) OVER (PARTITION BY series ORDER BY ts) AS prev FROM s
  WHERE metric = 'backfill/doc_count_write'
    AND job_name IS NOT NULL AND regexp_full_match(job_name, 'migrationbackfill.*')
)
SELECT date_trunc('minute', ts) AS window_start,
       sum(CASE WHEN value < prev THEN value ELSE value - prev END) AS written
FROM x WHERE prev IS NOT NULL GROUP BY 1
