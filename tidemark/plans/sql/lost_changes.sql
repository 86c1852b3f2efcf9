WITH r AS (
  SELECT event_id, event_ns, coalesce(data.value.name, data.old_value.name) AS name,
         data.value.name IS NOT NULL AS leaves, data.value.update_ns AS written_ns,
         data.old_value.name IS NOT NULL AS had_before, data.old_value.update_ns AS before_ns,
         row_number() OVER (PARTITION BY event_id ORDER BY arrival_ns, attempt) AS rn
  FROM change_feed WHERE database = 'prod-db' AND event_ns IS NOT NULL
),
c AS (SELECT * FROM r WHERE rn = 1 AND name IS NOT NULL),
p AS (
  SELECT *, (SELECT max(o.event_ns) FROM c o WHERE o.name = c.name AND o.event_ns < c.event_ns) AS previous_ns
  FROM c WHERE event_ns > 1772431200000000000
),
l AS (
  SELECT event_id, name, event_ns, previous_ns,
         CASE WHEN had_before AND before_ns > 1772431200000000000
                   AND NOT EXISTS (SELECT 1 FROM c o WHERE o.name = p.name AND o.leaves
                                   AND (o.event_ns = p.before_ns OR o.written_ns = p.before_ns)) THEN 'write'
              WHEN NOT had_before AND previous_ns IS NOT NULL
                   AND NOT EXISTS (SELECT 1 FROM c o WHERE o.name = p.name AND o.event_ns = p.previous_ns
                                   AND NOT o.leaves) THEN 'delete' END AS lost
  FROM p
)
SELECT event_id, name, event_ns, lost, previous_ns FROM l WHERE lost IS NOT NULL
