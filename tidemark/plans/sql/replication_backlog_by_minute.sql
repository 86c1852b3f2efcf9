WITH ev AS (
  SELECT event_id, min(event_ns) AS event_ns, min(arrival_ns) AS arrival_ns FROM change_feed
  WHERE database = 'prod-db' AND event_ns IS NOT NULL GROUP BY event_id),
minutes AS (SELECT event_ns // 60000000000 AS m FROM ev UNION SELECT arrival_ns // 60000000000 FROM ev)
SELECT make_timestamp(m * 60000000) AS minute,
       (SELECT count(*) FROM ev WHERE event_ns // 60000000000 = m) AS committed,
       (SELECT count(*) FROM ev WHERE arrival_ns // 60000000000 = m) AS received,
       (SELECT count(*) FROM ev WHERE event_ns < (m + 1) * 60000000000 AND arrival_ns >= (m + 1) * 60000000000) AS pending,
       (SELECT min(event_ns) FROM ev WHERE event_ns < (m + 1) * 60000000000 AND arrival_ns >= (m + 1) * 60000000000) AS oldest_pending_ns
FROM minutes
