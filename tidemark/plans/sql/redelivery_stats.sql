WITH ev AS (
  SELECT event_id, min(arrival_ns) AS first_arrival, count(*) AS rows_, count(DISTINCT attempt) AS attempts
  FROM change_feed GROUP BY 1
),
dr AS (SELECT event_id, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM change_feed) GROUP BY 1)
SELECT date_trunc('hour', make_timestamp(first_arrival // 1000)) AS hour_start, count(*) AS events,
       sum(rows_) - count(*) AS extra_rows, count(*) FILTER (WHERE attempts > 1) AS redelivered,
       sum(rows_ - distinct_rows) AS exact_repeats
FROM ev JOIN dr USING (event_id) GROUP BY 1
