WITH s AS (
  SELECT timezone('UTC', ts) AS ts, metric, series, job_name, database_id, value FROM metric_samples
),
m AS (
  SELECT series, metric, date_trunc('minute', ts) AS window_start, avg(value) AS v FROM s
  WHERE metric IN ('backfill/doc_count_write', 'backfill/doc_count_noop_write')
    AND job_name IS NOT NULL AND regexp_full_match(job_name, 'migrationbackfill.*')
  GROUP BY 1, 2, 3
)
SELECT metric, window_start, sum(v) AS value FROM m GROUP BY 1, 2
