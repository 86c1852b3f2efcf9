WITH t AS (
  SELECT request_id, request_ns,
         regexp_replace(body, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS b FROM op_requests
),
l AS (
  SELECT request_id, request_ns, generate_subscripts(string_split(b, chr(10)), 1) AS line_no,
         unnest(string_split(b, chr(10))) AS line
  FROM t WHERE b <> ''
),
c AS (
  SELECT *, string_split(regexp_replace(line, '=+$', ''), '=') AS parts FROM l
),
v AS (
  SELECT *, CASE WHEN len(parts) <> 2 THEN 'bad_format'
                 WHEN parts[2] NOT IN ('insert', 'update', 'delete') THEN 'bad_op' END AS problem
  FROM c
),
bad AS (SELECT DISTINCT request_id FROM v WHERE problem IS NOT NULL),
first_bad AS (
  SELECT request_id, problem AS reason, CAST(line_no AS INTEGER) AS bad_line, line FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY line_no) AS rn FROM v
    WHERE problem IS NOT NULL) WHERE rn = 1
)
SELECT request_id, reason, bad_line, line FROM first_bad
UNION ALL
SELECT request_id, 'empty_body', NULL, NULL FROM t WHERE b = ''
