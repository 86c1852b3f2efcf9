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
m AS (
  SELECT request_id, line_no, request_ns,
         'projects/src-proj-41/databases/prod-db/documents/load_test_data/' || parts[1] AS name, parts[2] AS op
  FROM v WHERE request_id NOT IN (SELECT request_id FROM bad)
),
w AS (SELECT *, row_number() OVER (PARTITION BY name ORDER BY request_ns DESC, request_id DESC, line_no DESC) AS rn FROM m)
SELECT name, request_id AS last_request_id, op AS last_op FROM w WHERE rn = 1 AND op <> 'delete'
