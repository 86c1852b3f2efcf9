WITH s AS (
  SELECT timezone('UTC', ts) AS ts, metric, series, value FROM metric_samples
  WHERE metric IN ('backfill/doc_count_write', 'backfill/doc_count_noop_write')
    AND job_name IS NOT NULL AND regexp_full_match(job_name, 'migrationbackfill.*')
),
x AS (
  SELECT metric, value, lag(value) OVER (PARTITION BY metric, series ORDER BY ts) AS prev FROM s
),
t AS (
  SELECT metric, sum(CASE WHEN value < prev THEN value ELSE value - prev END) AS total
  FROM x WHERE prev IS NOT NULL GROUP BY metric
),
span AS (SELECT min(ts) AS started, max(ts) AS finished FROM s),
k AS (SELECT * FROM (VALUES ('backfill/doc_count_write'), ('backfill/doc_count_noop_write')) v(metric))
SELECT k.metric, started, finished,
       (epoch_us(finished) - epoch_us(started)) / 1e6 AS seconds,
       coalesce(total, 0.0) AS total,
       CASE WHEN finished > started
            THEN coalesce(total, 0.0) / ((epoch_us(finished) - epoch_us(started)) / 1e6) END AS per_second
FROM k LEFT JOIN t USING (metric), span
