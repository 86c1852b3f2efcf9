WITH s AS (
  SELECT timezone('UTC', ts) AS ts, metric, series, job_name, database_id, value FROM metric_samples
)
SELECT database_id, date_trunc('minute', ts) AS window_start,
       CASE WHEN count(*) FILTER (WHERE metric = 'db/write_ops_count') > 0
            THEN sum(value) FILTER (WHERE metric = 'db/write_ops_count') / 60.0
            ELSE sum(value) FILTER (WHERE metric = 'db/delete_ops_count') / 60.0 END AS rate,
       count(*) FILTER (WHERE metric = 'db/write_ops_count') = 0 AS from_deletes
FROM s WHERE metric IN ('db/write_ops_count', 'db/delete_ops_count') GROUP BY 1, 2
