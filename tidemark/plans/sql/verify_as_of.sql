WITH r AS (
  SELECT event_id, event_ns, arrival_ns, attempt,
         coalesce(data.value.name, data.old_value.name) AS name,
         CASE WHEN data.value.name IS NOT NULL THEN false
              WHEN data.old_value.name IS NOT NULL THEN true END AS is_delete,
         CASE WHEN data.value.name IS NOT NULL THEN data.value.fields END AS fields
  FROM change_feed WHERE database = 'prod-db' AND event_ns IS NOT NULL
),
e AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY arrival_ns, attempt) AS rn,
           min(arrival_ns) OVER (PARTITION BY event_id) AS first_arrival_ns
    FROM r) WHERE rn = 1
),
src_state AS (
  SELECT name, fields FROM (
    SELECT *, row_number() OVER (PARTITION BY name ORDER BY v DESC, rk, arr, eid) AS rn FROM (
      SELECT name, version_ns AS v, false AS del, 1 AS rk, CAST(NULL AS BIGINT) AS arr,
             CAST(NULL AS VARCHAR) AS eid, fields
      FROM source_docs WHERE contains(name, '/documents/')
      UNION ALL
      SELECT name, event_ns, is_delete, 0, first_arrival_ns, event_id, fields FROM e WHERE name IS NOT NULL
    ) WHERE v <= 1772460000000000000
  ) WHERE rn = 1 AND NOT del
),
prior AS (
  SELECT 'projects/src-proj-41/databases/prod-db/documents/' || substr(name, strpos(name, '/documents/') + 11) AS sname, fields FROM dest_docs WHERE contains(name, '/documents/')
),
best AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY name ORDER BY event_ns DESC, first_arrival_ns, event_id) AS rn
                 FROM e WHERE event_ns > 1772431200000000000 AND name IS NOT NULL AND first_arrival_ns <= 1772460000000000000) WHERE rn = 1
),
applied AS (
  SELECT b.* FROM best b LEFT JOIN hwm_journal j ON j.journal_key = replace(replace(replace(to_base64(from_hex(sha256(b.name))), '+', '-'), '/', '_'), '=', '')
  WHERE b.event_ns > coalesce(j.hwm_ns, 0)
),
dst_state AS (
  SELECT sname AS name, fields FROM prior WHERE sname NOT IN (SELECT name FROM applied)
  UNION ALL
  SELECT name, fields FROM applied WHERE NOT is_delete
),
sides AS (
  SELECT 'source' AS side, name, substr(name, strpos(name, '/documents/') + 11) AS path, fields FROM src_state
  WHERE contains(name, '/documents/') AND NOT contains(name, '_SyncJournal')
  UNION ALL
  SELECT 'destination', name, substr(name, strpos(name, '/documents/') + 11), fields FROM dst_state
  WHERE contains(name, '/documents/') AND NOT contains(name, '_SyncJournal')
),
dg AS (
  SELECT side, name, path, CAST(abs((CASE WHEN list_reduce(flatten(list_transform(string_split(path, ''), lambda ch:
           CASE WHEN unicode(ch) > 65535
                THEN [55296 + ((unicode(ch) - 65536) >> 10), 56320 + ((unicode(ch) - 65536) & 1023)]
                ELSE [unicode(ch)] END)), lambda acc, x: (acc * 31 + x) % 4294967296, CAST(0 AS BIGINT)) >= 2147483648 THEN list_reduce(flatten(list_transform(string_split(path, ''), lambda ch:
           CASE WHEN unicode(ch) > 65535
                THEN [55296 + ((unicode(ch) - 65536) >> 10), 56320 + ((unicode(ch) - 65536) & 1023)]
                ELSE [unicode(ch)] END)), lambda acc, x: (acc * 31 + x) % 4294967296, CAST(0 AS BIGINT)) - 4294967296 ELSE list_reduce(flatten(list_transform(string_split(path, ''), lambda ch:
           CASE WHEN unicode(ch) > 65535
                THEN [55296 + ((unicode(ch) - 65536) >> 10), 56320 + ((unicode(ch) - 65536) & 1023)]
                ELSE [unicode(ch)] END)), lambda acc, x: (acc * 31 + x) % 4294967296, CAST(0 AS BIGINT)) END) % 100) AS INTEGER) AS shard, (CASE WHEN fields IS NULL THEN NULL ELSE sha256(encode('amount') || (CASE WHEN fields.amount IS NULL THEN from_hex('06') ELSE from_hex('03') || from_hex(printf('%016x', (CASE WHEN signbit(fields.amount) THEN (CASE WHEN abs(fields.amount) = 0 THEN CAST(0 AS UBIGINT) WHEN abs(fields.amount) < pow(2, -1022) THEN CAST(abs(fields.amount) * pow(2, 1074) AS UBIGINT) ELSE (CAST((CASE WHEN abs(fields.amount) / pow(2, CAST(floor(log2(abs(fields.amount))) AS INTEGER)) >= 2 THEN CAST(floor(log2(abs(fields.amount))) AS INTEGER) + 1 WHEN abs(fields.amount) / pow(2, CAST(floor(log2(abs(fields.amount))) AS INTEGER)) < 1 THEN CAST(floor(log2(abs(fields.amount))) AS INTEGER) - 1 ELSE CAST(floor(log2(abs(fields.amount))) AS INTEGER) END) + 1023 AS UBIGINT) << 52) + CAST((abs(fields.amount) / pow(2, (CASE WHEN abs(fields.amount) / pow(2, CAST(floor(log2(abs(fields.amount))) AS INTEGER)) >= 2 THEN CAST(floor(log2(abs(fields.amount))) AS INTEGER) + 1 WHEN abs(fields.amount) / pow(2, CAST(floor(log2(abs(fields.amount))) AS INTEGER)) < 1 THEN CAST(floor(log2(abs(fields.amount))) AS INTEGER) - 1 ELSE CAST(floor(log2(abs(fields.amount))) AS INTEGER) END)) - 1) * 4503599627370496 AS UBIGINT) END) + CAST(9223372036854775808 AS UBIGINT) ELSE (CASE WHEN abs(fields.amount) = 0 THEN CAST(0 AS UBIGINT) WHEN abs(fields.amount) < pow(2, -1022) THEN CAST(abs(fields.amount) * pow(2, 1074) AS UBIGINT) ELSE (CAST((CASE WHEN abs(fields.amount) / pow(2, CAST(floor(log2(abs(fields.amount))) AS INTEGER)) >= 2 THEN CAST(floor(log2(abs(fields.amount))) AS INTEGER) + 1 WHEN abs(fields.amount) / pow(2, CAST(floor(log2(abs(fields.amount))) AS INTEGER)) < 1 THEN CAST(floor(log2(abs(fields.amount))) AS INTEGER) - 1 ELSE CAST(floor(log2(abs(fields.amount))) AS INTEGER) END) + 1023 AS UBIGINT) << 52) + CAST((abs(fields.amount) / pow(2, (CASE WHEN abs(fields.amount) / pow(2, CAST(floor(log2(abs(fields.amount))) AS INTEGER)) >= 2 THEN CAST(floor(log2(abs(fields.amount))) AS INTEGER) + 1 WHEN abs(fields.amount) / pow(2, CAST(floor(log2(abs(fields.amount))) AS INTEGER)) < 1 THEN CAST(floor(log2(abs(fields.amount))) AS INTEGER) - 1 ELSE CAST(floor(log2(abs(fields.amount))) AS INTEGER) END)) - 1) * 4503599627370496 AS UBIGINT) END) END))) END) || encode('blob') || (CASE WHEN fields.blob IS NULL THEN from_hex('06') ELSE from_hex('0b') || fields.blob END) || encode('created_at') || (CASE WHEN fields.created_at IS NULL THEN from_hex('06') ELSE from_hex('05') || from_hex(printf('%016x', CAST(((epoch_us(fields.created_at)) - (((epoch_us(fields.created_at)) % 1000000) + 1000000) % 1000000) // 1000000 AS BIGINT))) || from_hex(printf('%08x', CAST((((epoch_us(fields.created_at)) % 1000000) + 1000000) % 1000000 * 1000 AS INTEGER))) END) || encode('location') || (CASE WHEN fields.location IS NULL THEN from_hex('06') ELSE from_hex('08') || from_hex(printf('%016x', (CASE WHEN signbit(fields.location.latitude) THEN (CASE WHEN abs(fields.location.latitude) = 0 THEN CAST(0 AS UBIGINT) WHEN abs(fields.location.latitude) < pow(2, -1022) THEN CAST(abs(fields.location.latitude) * pow(2, 1074) AS UBIGINT) ELSE (CAST((CASE WHEN abs(fields.location.latitude) / pow(2, CAST(floor(log2(abs(fields.location.latitude))) AS INTEGER)) >= 2 THEN CAST(floor(log2(abs(fields.location.latitude))) AS INTEGER) + 1 WHEN abs(fields.location.latitude) / pow(2, CAST(floor(log2(abs(fields.location.latitude))) AS INTEGER)) < 1 THEN CAST(floor(log2(abs(fields.location.latitude))) AS INTEGER) - 1 ELSE CAST(floor(log2(abs(fields.location.latitude))) AS INTEGER) END) + 1023 AS UBIGINT) << 52) + CAST((abs(fields.location.latitude) / pow(2, (CASE WHEN abs(fields.location.latitude) / pow(2, CAST(floor(log2(abs(fields.location.latitude))) AS INTEGER)) >= 2 THEN CAST(floor(log2(abs(fields.location.latitude))) AS INTEGER) + 1 WHEN abs(fields.location.latitude) / pow(2, CAST(floor(log2(abs(fields.location.latitude))) AS INTEGER)) < 1 THEN CAST(floor(log2(abs(fields.location.latitude))) AS INTEGER) - 1 ELSE CAST(floor(log2(abs(fields.location.latitude))) AS INTEGER) END)) - 1) * 4503599627370496 AS UBIGINT) END) + CAST(9223372036854775808 AS UBIGINT) ELSE (CASE WHEN abs(fields.location.latitude) = 0 THEN CAST(0 AS UBIGINT) WHEN abs(fields.location.latitude) < pow(2, -1022) THEN CAST(abs(fields.location.latitude) * pow(2, 1074) AS UBIGINT) ELSE (CAST((CASE WHEN abs(fields.location.latitude) / pow(2, CAST(floor(log2(abs(fields.location.latitude))) AS INTEGER)) >= 2 THEN CAST(floor(log2(abs(fields.location.latitude))) AS INTEGER) + 1 WHEN abs(fields.location.latitude) / pow(2, CAST(floor(log2(abs(fields.location.latitude))) AS INTEGER)) < 1 THEN CAST(floor(log2(abs(fields.location.latitude))) AS INTEGER) - 1 ELSE CAST(floor(log2(abs(fields.location.latitude))) AS INTEGER) END) + 1023 AS UBIGINT) << 52) + CAST((abs(fields.location.latitude) / pow(2, (CASE WHEN abs(fields.location.latitude) / pow(2, CAST(floor(log2(abs(fields.location.latitude))) AS INTEGER)) >= 2 THEN CAST(floor(log2(abs(fields.location.latitude))) AS INTEGER) + 1 WHEN abs(fields.location.latitude) / pow(2, CAST(floor(log2(abs(fields.location.latitude))) AS INTEGER)) < 1 THEN CAST(floor(log2(abs(fields.location.latitude))) AS INTEGER) - 1 ELSE CAST(floor(log2(abs(fields.location.latitude))) AS INTEGER) END)) - 1) * 4503599627370496 AS UBIGINT) END) END))) || from_hex(printf('%016x', (CASE WHEN signbit(fields.location.longitude) THEN (CASE WHEN abs(fields.location.longitude) = 0 THEN CAST(0 AS UBIGINT) WHEN abs(fields.location.longitude) < pow(2, -1022) THEN CAST(abs(fields.location.longitude) * pow(2, 1074) AS UBIGINT) ELSE (CAST((CASE WHEN abs(fields.location.longitude) / pow(2, CAST(floor(log2(abs(fields.location.longitude))) AS INTEGER)) >= 2 THEN CAST(floor(log2(abs(fields.location.longitude))) AS INTEGER) + 1 WHEN abs(fields.location.longitude) / pow(2, CAST(floor(log2(abs(fields.location.longitude))) AS INTEGER)) < 1 THEN CAST(floor(log2(abs(fields.location.longitude))) AS INTEGER) - 1 ELSE CAST(floor(log2(abs(fields.location.longitude))) AS INTEGER) END) + 1023 AS UBIGINT) << 52) + CAST((abs(fields.location.longitude) / pow(2, (CASE WHEN abs(fields.location.longitude) / pow(2, CAST(floor(log2(abs(fields.location.longitude))) AS INTEGER)) >= 2 THEN CAST(floor(log2(abs(fields.location.longitude))) AS INTEGER) + 1 WHEN abs(fields.location.longitude) / pow(2, CAST(floor(log2(abs(fields.location.longitude))) AS INTEGER)) < 1 THEN CAST(floor(log2(abs(fields.location.longitude))) AS INTEGER) - 1 ELSE CAST(floor(log2(abs(fields.location.longitude))) AS INTEGER) END)) - 1) * 4503599627370496 AS UBIGINT) END) + CAST(9223372036854775808 AS UBIGINT) ELSE (CASE WHEN abs(fields.location.longitude) = 0 THEN CAST(0 AS UBIGINT) WHEN abs(fields.location.longitude) < pow(2, -1022) THEN CAST(abs(fields.location.longitude) * pow(2, 1074) AS UBIGINT) ELSE (CAST((CASE WHEN abs(fields.location.longitude) / pow(2, CAST(floor(log2(abs(fields.location.longitude))) AS INTEGER)) >= 2 THEN CAST(floor(log2(abs(fields.location.longitude))) AS INTEGER) + 1 WHEN abs(fields.location.longitude) / pow(2, CAST(floor(log2(abs(fields.location.longitude))) AS INTEGER)) < 1 THEN CAST(floor(log2(abs(fields.location.longitude))) AS INTEGER) - 1 ELSE CAST(floor(log2(abs(fields.location.longitude))) AS INTEGER) END) + 1023 AS UBIGINT) << 52) + CAST((abs(fields.location.longitude) / pow(2, (CASE WHEN abs(fields.location.longitude) / pow(2, CAST(floor(log2(abs(fields.location.longitude))) AS INTEGER)) >= 2 THEN CAST(floor(log2(abs(fields.location.longitude))) AS INTEGER) + 1 WHEN abs(fields.location.longitude) / pow(2, CAST(floor(log2(abs(fields.location.longitude))) AS INTEGER)) < 1 THEN CAST(floor(log2(abs(fields.location.longitude))) AS INTEGER) - 1 ELSE CAST(floor(log2(abs(fields.location.longitude))) AS INTEGER) END)) - 1) * 4503599627370496 AS UBIGINT) END) END))) END) || encode('meta') || (CASE WHEN fields.meta IS NULL THEN from_hex('06') ELSE from_hex('0a') || encode('client') || (CASE WHEN fields.meta.client IS NULL THEN from_hex('06') ELSE from_hex('01') || encode(fields.meta.client) END) || encode('note') || (CASE WHEN fields.meta.note IS NULL THEN from_hex('06') ELSE from_hex('01') || encode(fields.meta.note) END) || encode('revision') || (CASE WHEN fields.meta.revision IS NULL THEN from_hex('06') ELSE from_hex('02') || from_hex(printf('%016x', CAST(fields.meta.revision AS BIGINT))) END) END) || encode('owner') || (CASE WHEN fields.owner IS NULL THEN from_hex('06') ELSE from_hex('07') || encode(fields.owner) END) || encode('payload') || (CASE WHEN fields.payload IS NULL THEN from_hex('06') ELSE from_hex('01') || encode(fields.payload) END) || encode('stage') || (CASE WHEN fields.stage IS NULL THEN from_hex('06') ELSE from_hex('01') || encode(fields.stage) END) || encode('status') || (CASE WHEN fields.status IS NULL THEN from_hex('06') ELSE from_hex('01') || encode(fields.status) END) || encode('tags') || (CASE WHEN fields.tags IS NULL THEN from_hex('06') ELSE from_hex('09') || list_reduce(list_transform(fields.tags, lambda t: CASE WHEN t IS NULL THEN from_hex('06') ELSE from_hex('01') || encode(t) END), lambda acc, b: acc || b, from_hex('')) END) || encode('time') || (CASE WHEN fields.time IS NULL THEN from_hex('06') ELSE from_hex('02') || from_hex(printf('%016x', CAST(fields.time AS BIGINT))) END) || encode('updatedDuring') || (CASE WHEN fields.updatedDuring IS NULL THEN from_hex('06') ELSE from_hex('04') || CASE WHEN fields.updatedDuring THEN from_hex('01') ELSE from_hex('00') END END)) END) AS digest, encode('amount') || (CASE WHEN fields.amount IS NULL THEN from_hex('06') ELSE from_hex('03') || from_hex(printf('%016x', (CASE WHEN signbit(fields.amount) THEN (CASE WHEN abs(fields.amount) = 0 THEN CAST(0 AS UBIGINT) WHEN abs(fields.amount) < pow(2, -1022) THEN CAST(abs(fields.amount) * pow(2, 1074) AS UBIGINT) ELSE (CAST((CASE WHEN abs(fields.amount) / pow(2, CAST(floor(log2(abs(fields.amount))) AS INTEGER)) >= 2 THEN CAST(floor(log2(abs(fields.amount))) AS INTEGER) + 1 WHEN abs(fields.amount) / pow(2, CAST(floor(log2(abs(fields.amount))) AS INTEGER)) < 1 THEN CAST(floor(log2(abs(fields.amount))) AS INTEGER) - 1 ELSE CAST(floor(log2(abs(fields.amount))) AS INTEGER) END) + 1023 AS UBIGINT) << 52) + CAST((abs(fields.amount) / pow(2, (CASE WHEN abs(fields.amount) / pow(2, CAST(floor(log2(abs(fields.amount))) AS INTEGER)) >= 2 THEN CAST(floor(log2(abs(fields.amount))) AS INTEGER) + 1 WHEN abs(fields.amount) / pow(2, CAST(floor(log2(abs(fields.amount))) AS INTEGER)) < 1 THEN CAST(floor(log2(abs(fields.amount))) AS INTEGER) - 1 ELSE CAST(floor(log2(abs(fields.amount))) AS INTEGER) END)) - 1) * 4503599627370496 AS UBIGINT) END) + CAST(9223372036854775808 AS UBIGINT) ELSE (CASE WHEN abs(fields.amount) = 0 THEN CAST(0 AS UBIGINT) WHEN abs(fields.amount) < pow(2, -1022) THEN CAST(abs(fields.amount) * pow(2, 1074) AS UBIGINT) ELSE (CAST((CASE WHEN abs(fields.amount) / pow(2, CAST(floor(log2(abs(fields.amount))) AS INTEGER)) >= 2 THEN CAST(floor(log2(abs(fields.amount))) AS INTEGER) + 1 WHEN abs(fields.amount) / pow(2, CAST(floor(log2(abs(fields.amount))) AS INTEGER)) < 1 THEN CAST(floor(log2(abs(fields.amount))) AS INTEGER) - 1 ELSE CAST(floor(log2(abs(fields.amount))) AS INTEGER) END) + 1023 AS UBIGINT) << 52) + CAST((abs(fields.amount) / pow(2, (CASE WHEN abs(fields.amount) / pow(2, CAST(floor(log2(abs(fields.amount))) AS INTEGER)) >= 2 THEN CAST(floor(log2(abs(fields.amount))) AS INTEGER) + 1 WHEN abs(fields.amount) / pow(2, CAST(floor(log2(abs(fields.amount))) AS INTEGER)) < 1 THEN CAST(floor(log2(abs(fields.amount))) AS INTEGER) - 1 ELSE CAST(floor(log2(abs(fields.amount))) AS INTEGER) END)) - 1) * 4503599627370496 AS UBIGINT) END) END))) END) || encode('blob') || (CASE WHEN fields.blob IS NULL THEN from_hex('06') ELSE from_hex('0b') || fields.blob END) || encode('created_at') || (CASE WHEN fields.created_at IS NULL THEN from_hex('06') ELSE from_hex('05') || from_hex(printf('%016x', CAST(((epoch_us(fields.created_at)) - (((epoch_us(fields.created_at)) % 1000000) + 1000000) % 1000000) // 1000000 AS BIGINT))) || from_hex(printf('%08x', CAST((((epoch_us(fields.created_at)) % 1000000) + 1000000) % 1000000 * 1000 AS INTEGER))) END) || encode('location') || (CASE WHEN fields.location IS NULL THEN from_hex('06') ELSE from_hex('08') || from_hex(printf('%016x', (CASE WHEN signbit(fields.location.latitude) THEN (CASE WHEN abs(fields.location.latitude) = 0 THEN CAST(0 AS UBIGINT) WHEN abs(fields.location.latitude) < pow(2, -1022) THEN CAST(abs(fields.location.latitude) * pow(2, 1074) AS UBIGINT) ELSE (CAST((CASE WHEN abs(fields.location.latitude) / pow(2, CAST(floor(log2(abs(fields.location.latitude))) AS INTEGER)) >= 2 THEN CAST(floor(log2(abs(fields.location.latitude))) AS INTEGER) + 1 WHEN abs(fields.location.latitude) / pow(2, CAST(floor(log2(abs(fields.location.latitude))) AS INTEGER)) < 1 THEN CAST(floor(log2(abs(fields.location.latitude))) AS INTEGER) - 1 ELSE CAST(floor(log2(abs(fields.location.latitude))) AS INTEGER) END) + 1023 AS UBIGINT) << 52) + CAST((abs(fields.location.latitude) / pow(2, (CASE WHEN abs(fields.location.latitude) / pow(2, CAST(floor(log2(abs(fields.location.latitude))) AS INTEGER)) >= 2 THEN CAST(floor(log2(abs(fields.location.latitude))) AS INTEGER) + 1 WHEN abs(fields.location.latitude) / pow(2, CAST(floor(log2(abs(fields.location.latitude))) AS INTEGER)) < 1 THEN CAST(floor(log2(abs(fields.location.latitude))) AS INTEGER) - 1 ELSE CAST(floor(log2(abs(fields.location.latitude))) AS INTEGER) END)) - 1) * 4503599627370496 AS UBIGINT) END) + CAST(9223372036854775808 AS UBIGINT) ELSE (CASE WHEN abs(fields.location.latitude) = 0 THEN CAST(0 AS UBIGINT) WHEN abs(fields.location.latitude) < pow(2, -1022) THEN CAST(abs(fields.location.latitude) * pow(2, 1074) AS UBIGINT) ELSE (CAST((CASE WHEN abs(fields.location.latitude) / pow(2, CAST(floor(log2(abs(fields.location.latitude))) AS INTEGER)) >= 2 THEN CAST(floor(log2(abs(fields.location.latitude))) AS INTEGER) + 1 WHEN abs(fields.location.latitude) / pow(2, CAST(floor(log2(abs(fields.location.latitude))) AS INTEGER)) < 1 THEN CAST(floor(log2(abs(fields.location.latitude))) AS INTEGER) - 1 ELSE CAST(floor(log2(abs(fields.location.latitude))) AS INTEGER) END) + 1023 AS UBIGINT) << 52) + CAST((abs(fields.location.latitude) / pow(2, (CASE WHEN abs(fields.location.latitude) / pow(2, CAST(floor(log2(abs(fields.location.latitude))) AS INTEGER)) >= 2 THEN CAST(floor(log2(abs(fields.location.latitude))) AS INTEGER) + 1 WHEN abs(fields.location.latitude) / pow(2, CAST(floor(log2(abs(fields.location.latitude))) AS INTEGER)) < 1 THEN CAST(floor(log2(abs(fields.location.latitude))) AS INTEGER) - 1 ELSE CAST(floor(log2(abs(fields.location.latitude))) AS INTEGER) END)) - 1) * 4503599627370496 AS UBIGINT) END) END))) || from_hex(printf('%016x', (CASE WHEN signbit(fields.location.longitude) THEN (CASE WHEN abs(fields.location.longitude) = 0 THEN CAST(0 AS UBIGINT) WHEN abs(fields.location.longitude) < pow(2, -1022) THEN CAST(abs(fields.location.longitude) * pow(2, 1074) AS UBIGINT) ELSE (CAST((CASE WHEN abs(fields.location.longitude) / pow(2, CAST(floor(log2(abs(fields.location.longitude))) AS INTEGER)) >= 2 THEN CAST(floor(log2(abs(fields.location.longitude))) AS INTEGER) + 1 WHEN abs(fields.location.longitude) / pow(2, CAST(floor(log2(abs(fields.location.longitude))) AS INTEGER)) < 1 THEN CAST(floor(log2(abs(fields.location.longitude))) AS INTEGER) - 1 ELSE CAST(floor(log2(abs(fields.location.longitude))) AS INTEGER) END) + 1023 AS UBIGINT) << 52) + CAST((abs(fields.location.longitude) / pow(2, (CASE WHEN abs(fields.location.longitude) / pow(2, CAST(floor(log2(abs(fields.location.longitude))) AS INTEGER)) >= 2 THEN CAST(floor(log2(abs(fields.location.longitude))) AS INTEGER) + 1 WHEN abs(fields.location.longitude) / pow(2, CAST(floor(log2(abs(fields.location.longitude))) AS INTEGER)) < 1 THEN CAST(floor(log2(abs(fields.location.longitude))) AS INTEGER) - 1 ELSE CAST(floor(log2(abs(fields.location.longitude))) AS INTEGER) END)) - 1) * 4503599627370496 AS UBIGINT) END) + CAST(9223372036854775808 AS UBIGINT) ELSE (CASE WHEN abs(fields.location.longitude) = 0 THEN CAST(0 AS UBIGINT) WHEN abs(fields.location.longitude) < pow(2, -1022) THEN CAST(abs(fields.location.longitude) * pow(2, 1074) AS UBIGINT) ELSE (CAST((CASE WHEN abs(fields.location.longitude) / pow(2, CAST(floor(log2(abs(fields.location.longitude))) AS INTEGER)) >= 2 THEN CAST(floor(log2(abs(fields.location.longitude))) AS INTEGER) + 1 WHEN abs(fields.location.longitude) / pow(2, CAST(floor(log2(abs(fields.location.longitude))) AS INTEGER)) < 1 THEN CAST(floor(log2(abs(fields.location.longitude))) AS INTEGER) - 1 ELSE CAST(floor(log2(abs(fields.location.longitude))) AS INTEGER) END) + 1023 AS UBIGINT) << 52) + CAST((abs(fields.location.longitude) / pow(2, (CASE WHEN abs(fields.location.longitude) / pow(2, CAST(floor(log2(abs(fields.location.longitude))) AS INTEGER)) >= 2 THEN CAST(floor(log2(abs(fields.location.longitude))) AS INTEGER) + 1 WHEN abs(fields.location.longitude) / pow(2, CAST(floor(log2(abs(fields.location.longitude))) AS INTEGER)) < 1 THEN CAST(floor(log2(abs(fields.location.longitude))) AS INTEGER) - 1 ELSE CAST(floor(log2(abs(fields.location.longitude))) AS INTEGER) END)) - 1) * 4503599627370496 AS UBIGINT) END) END))) END) || encode('meta') || (CASE WHEN fields.meta IS NULL THEN from_hex('06') ELSE from_hex('0a') || encode('client') || (CASE WHEN fields.meta.client IS NULL THEN from_hex('06') ELSE from_hex('01') || encode(fields.meta.client) END) || encode('note') || (CASE WHEN fields.meta.note IS NULL THEN from_hex('06') ELSE from_hex('01') || encode(fields.meta.note) END) || encode('revision') || (CASE WHEN fields.meta.revision IS NULL THEN from_hex('06') ELSE from_hex('02') || from_hex(printf('%016x', CAST(fields.meta.revision AS BIGINT))) END) END) || encode('owner') || (CASE WHEN fields.owner IS NULL THEN from_hex('06') ELSE from_hex('07') || encode(fields.owner) END) || encode('payload') || (CASE WHEN fields.payload IS NULL THEN from_hex('06') ELSE from_hex('01') || encode(fields.payload) END) || encode('stage') || (CASE WHEN fields.stage IS NULL THEN from_hex('06') ELSE from_hex('01') || encode(fields.stage) END) || encode('status') || (CASE WHEN fields.status IS NULL THEN from_hex('06') ELSE from_hex('01') || encode(fields.status) END) || encode('tags') || (CASE WHEN fields.tags IS NULL THEN from_hex('06') ELSE from_hex('09') || list_reduce(list_transform(fields.tags, lambda t: CASE WHEN t IS NULL THEN from_hex('06') ELSE from_hex('01') || encode(t) END), lambda acc, b: acc || b, from_hex('')) END) || encode('time') || (CASE WHEN fields.time IS NULL THEN from_hex('06') ELSE from_hex('02') || from_hex(printf('%016x', CAST(fields.time AS BIGINT))) END) || encode('updatedDuring') || (CASE WHEN fields.updatedDuring IS NULL THEN from_hex('06') ELSE from_hex('04') || CASE WHEN fields.updatedDuring THEN from_hex('01') ELSE from_hex('00') END END) AS enc
  FROM sides
),
sums AS (
  SELECT side, shard, count(*) AS doc_count,
         bit_xor(CAST('0x' || substr(digest, 1, 16) AS UBIGINT)) AS x0,
         bit_xor(CAST('0x' || substr(digest, 17, 16) AS UBIGINT)) AS x1,
         bit_xor(CAST('0x' || substr(digest, 33, 16) AS UBIGINT)) AS x2,
         bit_xor(CAST('0x' || substr(digest, 49, 16) AS UBIGINT)) AS x3
  FROM dg GROUP BY side, shard
),
sums2 AS (
  SELECT side, shard, doc_count,
         printf('%016x', x0) || printf('%016x', x1) || printf('%016x', x2) || printf('%016x', x3) AS hx
  FROM sums
),
chk AS (
  SELECT side, shard, doc_count, CASE WHEN ltrim(hx, '0') = '' THEN '0' ELSE ltrim(hx, '0') END AS checksum FROM sums2
),
cmp AS (
  SELECT coalesce(s.shard, d.shard) AS shard, coalesce(s.doc_count, 0) AS src_count,
         coalesce(d.doc_count, 0) AS dst_count, coalesce(s.checksum, '0') AS src_checksum,
         coalesce(d.checksum, '0') AS dst_checksum
  FROM (SELECT * FROM chk WHERE side = 'source') s
  FULL OUTER JOIN (SELECT * FROM chk WHERE side = 'destination') d ON s.shard = d.shard
),
cmp2 AS (
  SELECT *, src_count <> dst_count OR src_checksum <> dst_checksum AS mismatch FROM cmp
),
diff AS (
  SELECT coalesce(s.path, d.path) AS path, coalesce(s.shard, d.shard) AS shard,
         CASE WHEN d.path IS NULL THEN 'MISSING' WHEN s.path IS NULL THEN 'EXTRA' ELSE 'MISMATCH' END AS kind,
         CASE WHEN s.digest IS NULL THEN NULL WHEN ltrim(s.digest, '0') = '' THEN '0' ELSE ltrim(s.digest, '0') END AS src_hash,
         CASE WHEN d.digest IS NULL THEN NULL WHEN ltrim(d.digest, '0') = '' THEN '0' ELSE ltrim(d.digest, '0') END AS dst_hash
  FROM (SELECT * FROM dg WHERE side = 'source') s
  FULL OUTER JOIN (SELECT * FROM dg WHERE side = 'destination') d ON s.path = d.path
  WHERE s.path IS NULL OR d.path IS NULL OR s.enc IS DISTINCT FROM d.enc
)
SELECT path, shard, kind FROM diff WHERE shard IN (SELECT shard FROM cmp2 WHERE mismatch)
