WITH prior AS (
  SELECT 'projects/src-proj-41/databases/prod-db/documents/' || substr(name, strpos(name, '/documents/') + 11) AS sname, fields FROM dest_docs WHERE contains(name, '/documents/')
),
snap AS (
  SELECT s.name, s.fields FROM source_docs s LEFT JOIN hwm_journal j ON j.journal_key = replace(replace(replace(to_base64(from_hex(sha256(s.name))), '+', '-'), '/', '_'), '=', '')
  WHERE contains(s.name, '/documents/') AND NOT contains(s.name, '_SyncJournal')
    AND s.version_ns > coalesce(j.hwm_ns, 0)
),
final AS (
  SELECT sname AS name, fields, false AS from_snapshot FROM prior WHERE sname NOT IN (SELECT name FROM snap)
  UNION ALL
  SELECT name, fields, true FROM snap
)
SELECT 'projects/dst-proj-07/databases/replica-db/documents/' || substr(name, strpos(name, '/documents/') + 11) AS name, (CASE WHEN (CASE WHEN fields IS NULL THEN NULL ELSE sha256(encode('amount') || (CASE WHEN fields.amount IS NULL THEN from_hex('06') ELSE from_hex('03') || from_hex(printf('%016x', (CASE WHEN signbit(fields.amount) THEN (CASE WHEN abs(fields.amount) = 0 THEN CAST(0 AS UBIGINT) WHEN abs(fields.amount) < pow(2, -1022) THEN CAST(abs(fields.amount) * pow(2, 1074) AS UBIGINT) ELSE (CAST((CASE WHEN abs(fields.amount) / pow(2, CAST(floor(log2(abs(fields.amount))) AS INTEGER)) >= 2 THEN CAST(floor(log2(abs(fields.amount))) AS INTEGER) + 1 WHEN abs(fields.amount) / pow(2, CAST(floor(log2(abs(fields.amount))) AS INTEGER)) < 1 THEN CAST(floor(log2(abs(fields.amount))) AS INTEGER) - 1 ELSE CAST(floor(log2(abs(fields.amount))) AS INTEGER) END) + 1023 AS UBIGINT) << 52) + CAST((abs(fields.amount) / pow(2, (CASE WHEN abs(fields.amount) / pow(2, CAST(floor(log2(abs(fields.amount))) AS INTEGER)) >= 2 THEN CAST(floor(log2(abs(fields.amount))) AS INTEGER) + 1 WHEN abs(fields.amount) / pow(2, CAST(floor(log2(abs(fields.amount))) AS INTEGER)) < 1 THEN CAST(floor(log2(abs(fields.amount))) AS INTEGER) - 1 ELSE CAST(floor(log2(abs(fields.amount))) AS INTEGER) END)) - 1) * 4503599627370496 AS UBIGINT) END) + CAST(9223372036854775808 AS UBIGINT) ELSE (CASE WHEN abs(fields.amount) = 0 THEN CAST(0 AS UBIGINT) WHEN abs(fields.amount) < pow(2, -1022) THEN CAST(abs(fields.amount) * pow(2, 1074) AS UBIGINT) ELSE (CAST((CASE WHEN abs(fields.amount) / pow(2, CAST(floor(log2(abs(fields.amount))) AS INTEGER)) >= 2 THEN CAST(floor(log2(abs(fields.amount))) AS INTEGER) + 1 WHEN abs(fields.amount) / pow(2, CAST(floor(log2(abs(fields.amount))) AS INTEGER)) < 1 THEN CAST(floor(log2(abs(fields.amount))) AS INTEGER) - 1 ELSE CAST(floor(log2(abs(fields.amount))) AS INTEGER) END) + 1023 AS UBIGINT) << 52) + CAST((abs(fields.amount) / pow(2, (CASE WHEN abs(fields.amount) / pow(2, CAST(floor(log2(abs(fields.amount))) AS INTEGER)) >= 2 THEN CAST(floor(log2(abs(fields.amount))) AS INTEGER) + 1 WHEN abs(fields.amount) / pow(2, CAST(floor(log2(abs(fields.amount))) AS INTEGER)) < 1 THEN CAST(floor(log2(abs(fields.amount))) AS INTEGER) - 1 ELSE CAST(floor(log2(abs(fields.amount))) AS INTEGER) END)) - 1) * 4503599627370496 AS UBIGINT) END) END))) END) || encode('blob') || (CASE WHEN fields.blob IS NULL THEN from_hex('06') ELSE from_hex('0b') || fields.blob END) || encode('created_at') || (CASE WHEN fields.created_at IS NULL THEN from_hex('06') ELSE from_hex('05') || from_hex(printf('%016x', CAST(((epoch_us(fields.created_at)) - (((epoch_us(fields.created_at)) % 1000000) + 1000000) % 1000000) // 1000000 AS BIGINT))) || from_hex(printf('%08x', CAST((((epoch_us(fields.created_at)) % 1000000) + 1000000) % 1000000 * 1000 AS INTEGER))) END) || encode('location') || (CASE WHEN fields.location IS NULL THEN from_hex('06') ELSE from_hex('08') || from_hex(printf('%016x', (CASE WHEN signbit(fields.location.latitude) THEN (CASE WHEN abs(fields.location.latitude) = 0 THEN CAST(0 AS UBIGINT) WHEN abs(fields.location.latitude) < pow(2, -1022) THEN CAST(abs(fields.location.latitude) * pow(2, 1074) AS UBIGINT) ELSE (CAST((CASE WHEN abs(fields.location.latitude) / pow(2, CAST(floor(log2(abs(fields.location.latitude))) AS INTEGER)) >= 2 THEN CAST(floor(log2(abs(fields.location.latitude))) AS INTEGER) + 1 WHEN abs(fields.location.latitude) / pow(2, CAST(floor(log2(abs(fields.location.latitude))) AS INTEGER)) < 1 THEN CAST(floor(log2(abs(fields.location.latitude))) AS INTEGER) - 1 ELSE CAST(floor(log2(abs(fields.location.latitude))) AS INTEGER) END) + 1023 AS UBIGINT) << 52) + CAST((abs(fields.location.latitude) / pow(2, (CASE WHEN abs(fields.location.latitude) / pow(2, CAST(floor(log2(abs(fields.location.latitude))) AS INTEGER)) >= 2 THEN CAST(floor(log2(abs(fields.location.latitude))) AS INTEGER) + 1 WHEN abs(fields.location.latitude) / pow(2, CAST(floor(log2(abs(fields.location.latitude))) AS INTEGER)) < 1 THEN CAST(floor(log2(abs(fields.location.latitude))) AS INTEGER) - 1 ELSE CAST(floor(log2(abs(fields.location.latitude))) AS INTEGER) END)) - 1) * 4503599627370496 AS UBIGINT) END) + CAST(9223372036854775808 AS UBIGINT) ELSE (CASE WHEN abs(fields.location.latitude) = 0 THEN CAST(0 AS UBIGINT) WHEN abs(fields.location.latitude) < pow(2, -1022) THEN CAST(abs(fields.location.latitude) * pow(2, 1074) AS UBIGINT) ELSE (CAST((CASE WHEN abs(fields.location.latitude) / pow(2, CAST(floor(log2(abs(fields.location.latitude))) AS INTEGER)) >= 2 THEN CAST(floor(log2(abs(fields.location.latitude))) AS INTEGER) + 1 WHEN abs(fields.location.latitude) / pow(2, CAST(floor(log2(abs(fields.location.latitude))) AS INTEGER)) < 1 THEN CAST(floor(log2(abs(fields.location.latitude))) AS INTEGER) - 1 ELSE CAST(floor(log2(abs(fields.location.latitude))) AS INTEGER) END) + 1023 AS UBIGINT) << 52) + CAST((abs(fields.location.latitude) / pow(2, (CASE WHEN abs(fields.location.latitude) / pow(2, CAST(floor(log2(abs(fields.location.latitude))) AS INTEGER)) >= 2 THEN CAST(floor(log2(abs(fields.location.latitude))) AS INTEGER) + 1 WHEN abs(fields.location.latitude) / pow(2, CAST(floor(log2(abs(fields.location.latitude))) AS INTEGER)) < 1 THEN CAST(floor(log2(abs(fields.location.latitude))) AS INTEGER) - 1 ELSE CAST(floor(log2(abs(fields.location.latitude))) AS INTEGER) END)) - 1) * 4503599627370496 AS UBIGINT) END) END))) || from_hex(printf('%016x', (CASE WHEN signbit(fields.location.longitude) THEN (CASE WHEN abs(fields.location.longitude) = 0 THEN CAST(0 AS UBIGINT) WHEN abs(fields.location.longitude) < pow(2, -1022) THEN CAST(abs(fields.location.longitude) * pow(2, 1074) AS UBIGINT) ELSE (CAST((CASE WHEN abs(fields.location.longitude) / pow(2, CAST(floor(log2(abs(fields.location.longitude))) AS INTEGER)) >= 2 THEN CAST(floor(log2(abs(fields.location.longitude))) AS INTEGER) + 1 WHEN abs(fields.location.longitude) / pow(2, CAST(floor(log2(abs(fields.location.longitude))) AS INTEGER)) < 1 THEN CAST(floor(log2(abs(fields.location.longitude))) AS INTEGER) - 1 ELSE CAST(floor(log2(abs(fields.location.longitude))) AS INTEGER) END) + 1023 AS UBIGINT) << 52) + CAST((abs(fields.location.longitude) / pow(2, (CASE WHEN abs(fields.location.longitude) / pow(2, CAST(floor(log2(abs(fields.location.longitude))) AS INTEGER)) >= 2 THEN CAST(floor(log2(abs(fields.location.longitude))) AS INTEGER) + 1 WHEN abs(fields.location.longitude) / pow(2, CAST(floor(log2(abs(fields.location.longitude))) AS INTEGER)) < 1 THEN CAST(floor(log2(abs(fields.location.longitude))) AS INTEGER) - 1 ELSE CAST(floor(log2(abs(fields.location.longitude))) AS INTEGER) END)) - 1) * 4503599627370496 AS UBIGINT) END) + CAST(9223372036854775808 AS UBIGINT) ELSE (CASE WHEN abs(fields.location.longitude) = 0 THEN CAST(0 AS UBIGINT) WHEN abs(fields.location.longitude) < pow(2, -1022) THEN CAST(abs(fields.location.longitude) * pow(2, 1074) AS UBIGINT) ELSE (CAST((CASE WHEN abs(fields.location.longitude) / pow(2, CAST(floor(log2(abs(fields.location.longitude))) AS INTEGER)) >= 2 THEN CAST(floor(log2(abs(fields.location.longitude))) AS INTEGER) + 1 WHEN abs(fields.location.longitude) / pow(2, CAST(floor(log2(abs(fields.location.longitude))) AS INTEGER)) < 1 THEN CAST(floor(log2(abs(fields.location.longitude))) AS INTEGER) - 1 ELSE CAST(floor(log2(abs(fields.location.longitude))) AS INTEGER) END) + 1023 AS UBIGINT) << 52) + CAST((abs(fields.location.longitude) / pow(2, (CASE WHEN abs(fields.location.longitude) / pow(2, CAST(floor(log2(abs(fields.location.longitude))) AS INTEGER)) >= 2 THEN CAST(floor(log2(abs(fields.location.longitude))) AS INTEGER) + 1 WHEN abs(fields.location.longitude) / pow(2, CAST(floor(log2(abs(fields.location.longitude))) AS INTEGER)) < 1 THEN CAST(floor(log2(abs(fields.location.longitude))) AS INTEGER) - 1 ELSE CAST(floor(log2(abs(fields.location.longitude))) AS INTEGER) END)) - 1) * 4503599627370496 AS UBIGINT) END) END))) END) || encode('meta') || (CASE WHEN fields.meta IS NULL THEN from_hex('06') ELSE from_hex('0a') || encode('client') || (CASE WHEN fields.meta.client IS NULL THEN from_hex('06') ELSE from_hex('01') || encode(fields.meta.client) END) || encode('note') || (CASE WHEN fields.meta.note IS NULL THEN from_hex('06') ELSE from_hex('01') || encode(fields.meta.note) END) || encode('revision') || (CASE WHEN fields.meta.revision IS NULL THEN from_hex('06') ELSE from_hex('02') || from_hex(printf('%016x', CAST(fields.meta.revision AS BIGINT))) END) END) || encode('owner') || (CASE WHEN fields.owner IS NULL THEN from_hex('06') ELSE from_hex('07') || encode(fields.owner) END) || encode('payload') || (CASE WHEN fields.payload IS NULL THEN from_hex('06') ELSE from_hex('01') || encode(fields.payload) END) || encode('stage') || (CASE WHEN fields.stage IS NULL THEN from_hex('06') ELSE from_hex('01') || encode(fields.stage) END) || encode('status') || (CASE WHEN fields.status IS NULL THEN from_hex('06') ELSE from_hex('01') || encode(fields.status) END) || encode('tags') || (CASE WHEN fields.tags IS NULL THEN from_hex('06') ELSE from_hex('09') || list_reduce(list_transform(fields.tags, lambda t: CASE WHEN t IS NULL THEN from_hex('06') ELSE from_hex('01') || encode(t) END), lambda acc, b: acc || b, from_hex('')) END) || encode('time') || (CASE WHEN fields.time IS NULL THEN from_hex('06') ELSE from_hex('02') || from_hex(printf('%016x', CAST(fields.time AS BIGINT))) END) || encode('updatedDuring') || (CASE WHEN fields.updatedDuring IS NULL THEN from_hex('06') ELSE from_hex('04') || CASE WHEN fields.updatedDuring THEN from_hex('01') ELSE from_hex('00') END END)) END) IS NULL THEN NULL WHEN ltrim((CASE WHEN fields IS NULL THEN NULL ELSE sha256(encode('amount') || (CASE WHEN fields.amount IS NULL THEN from_hex('06') ELSE from_hex('03') || from_hex(printf('%016x', (CASE WHEN signbit(fields.amount) THEN (CASE WHEN abs(fields.amount) = 0 THEN CAST(0 AS UBIGINT) WHEN abs(fields.amount) < pow(2, -1022) THEN CAST(abs(fields.amount) * pow(2, 1074) AS UBIGINT) ELSE (CAST((CASE WHEN abs(fields.amount) / pow(2, CAST(floor(log2(abs(fields.amount))) AS INTEGER)) >= 2 THEN CAST(floor(log2(abs(fields.amount))) AS INTEGER) + 1 WHEN abs(fields.amount) / pow(2, CAST(floor(log2(abs(fields.amount))) AS INTEGER)) < 1 THEN CAST(floor(log2(abs(fields.amount))) AS INTEGER) - 1 ELSE CAST(floor(log2(abs(fields.amount))) AS INTEGER) END) + 1023 AS UBIGINT) << 52) + CAST((abs(fields.amount) / pow(2, (CASE WHEN abs(fields.amount) / pow(2, CAST(floor(log2(abs(fields.amount))) AS INTEGER)) >= 2 THEN CAST(floor(log2(abs(fields.amount))) AS INTEGER) + 1 WHEN abs(fields.amount) / pow(2, CAST(floor(log2(abs(fields.amount))) AS INTEGER)) < 1 THEN CAST(floor(log2(abs(fields.amount))) AS INTEGER) - 1 ELSE CAST(floor(log2(abs(fields.amount))) AS INTEGER) END)) - 1) * 4503599627370496 AS UBIGINT) END) + CAST(9223372036854775808 AS UBIGINT) ELSE (CASE WHEN abs(fields.amount) = 0 THEN CAST(0 AS UBIGINT) WHEN abs(fields.amount) < pow(2, -1022) THEN CAST(abs(fields.amount) * pow(2, 1074) AS UBIGINT) ELSE (CAST((CASE WHEN abs(fields.amount) / pow(2, CAST(floor(log2(abs(fields.amount))) AS INTEGER)) >= 2 THEN CAST(floor(log2(abs(fields.amount))) AS INTEGER) + 1 WHEN abs(fields.amount) / pow(2, CAST(floor(log2(abs(fields.amount))) AS INTEGER)) < 1 THEN CAST(floor(log2(abs(fields.amount))) AS INTEGER) - 1 ELSE CAST(floor(log2(abs(fields.amount))) AS INTEGER) END) + 1023 AS UBIGINT) << 52) + CAST((abs(fields.amount) / pow(2, (CASE WHEN abs(fields.amount) / pow(2, CAST(floor(log2(abs(fields.amount))) AS INTEGER)) >= 2 THEN CAST(floor(log2(abs(fields.amount))) AS INTEGER) + 1 WHEN abs(fields.amount) / pow(2, CAST(floor(log2(abs(fields.amount))) AS INTEGER)) < 1 THEN CAST(floor(log2(abs(fields.amount))) AS INTEGER) - 1 ELSE CAST(floor(log2(abs(fields.amount))) AS INTEGER) END)) - 1) * 4503599627370496 AS UBIGINT) END) END))) END) || encode('blob') || (CASE WHEN fields.blob IS NULL THEN from_hex('06') ELSE from_hex('0b') || fields.blob END) || encode('created_at') || (CASE WHEN fields.created_at IS NULL THEN from_hex('06') ELSE from_hex('05') || from_hex(printf('%016x', CAST(((epoch_us(fields.created_at)) - (((epoch_us(fields.created_at)) % 1000000) + 1000000) % 1000000) // 1000000 AS BIGINT))) || from_hex(printf('%08x', CAST((((epoch_us(fields.created_at)) % 1000000) + 1000000) % 1000000 * 1000 AS INTEGER))) END) || encode('location') || (CASE WHEN fields.location IS NULL THEN from_hex('06') ELSE from_hex('08') || from_hex(printf('%016x', (CASE WHEN signbit(fields.location.latitude) THEN (CASE WHEN abs(fields.location.latitude) = 0 THEN CAST(0 AS UBIGINT) WHEN abs(fields.location.latitude) < pow(2, -1022) THEN CAST(abs(fields.location.latitude) * pow(2, 1074) AS UBIGINT) ELSE (CAST((CASE WHEN abs(fields.location.latitude) / pow(2, CAST(floor(log2(abs(fields.location.latitude))) AS INTEGER)) >= 2 THEN CAST(floor(log2(abs(fields.location.latitude))) AS INTEGER) + 1 WHEN abs(fields.location.latitude) / pow(2, CAST(floor(log2(abs(fields.location.latitude))) AS INTEGER)) < 1 THEN CAST(floor(log2(abs(fields.location.latitude))) AS INTEGER) - 1 ELSE CAST(floor(log2(abs(fields.location.latitude))) AS INTEGER) END) + 1023 AS UBIGINT) << 52) + CAST((abs(fields.location.latitude) / pow(2, (CASE WHEN abs(fields.location.latitude) / pow(2, CAST(floor(log2(abs(fields.location.latitude))) AS INTEGER)) >= 2 THEN CAST(floor(log2(abs(fields.location.latitude))) AS INTEGER) + 1 WHEN abs(fields.location.latitude) / pow(2, CAST(floor(log2(abs(fields.location.latitude))) AS INTEGER)) < 1 THEN CAST(floor(log2(abs(fields.location.latitude))) AS INTEGER) - 1 ELSE CAST(floor(log2(abs(fields.location.latitude))) AS INTEGER) END)) - 1) * 4503599627370496 AS UBIGINT) END) + CAST(9223372036854775808 AS UBIGINT) ELSE (CASE WHEN abs(fields.location.latitude) = 0 THEN CAST(0 AS UBIGINT) WHEN abs(fields.location.latitude) < pow(2, -1022) THEN CAST(abs(fields.location.latitude) * pow(2, 1074) AS UBIGINT) ELSE (CAST((CASE WHEN abs(fields.location.latitude) / pow(2, CAST(floor(log2(abs(fields.location.latitude))) AS INTEGER)) >= 2 THEN CAST(floor(log2(abs(fields.location.latitude))) AS INTEGER) + 1 WHEN abs(fields.location.latitude) / pow(2, CAST(floor(log2(abs(fields.location.latitude))) AS INTEGER)) < 1 THEN CAST(floor(log2(abs(fields.location.latitude))) AS INTEGER) - 1 ELSE CAST(floor(log2(abs(fields.location.latitude))) AS INTEGER) END) + 1023 AS UBIGINT) << 52) + CAST((abs(fields.location.latitude) / pow(2, (CASE WHEN abs(fields.location.latitude) / pow(2, CAST(floor(log2(abs(fields.location.latitude))) AS INTEGER)) >= 2 THEN CAST(floor(log2(abs(fields.location.latitude))) AS INTEGER) + 1 WHEN abs(fields.location.latitude) / pow(2, CAST(floor(log2(abs(fields.location.latitude))) AS INTEGER)) < 1 THEN CAST(floor(log2(abs(fields.location.latitude))) AS INTEGER) - 1 ELSE CAST(floor(log2(abs(fields.location.latitude))) AS INTEGER) END)) - 1) * 4503599627370496 AS UBIGINT) END) END))) || from_hex(printf('%016x', (CASE WHEN signbit(fields.location.longitude) THEN (CASE WHEN abs(fields.location.longitude) = 0 THEN CAST(0 AS UBIGINT) WHEN abs(fields.location.longitude) < pow(2, -1022) THEN CAST(abs(fields.location.longitude) * pow(2, 1074) AS UBIGINT) ELSE (CAST((CASE WHEN abs(fields.location.longitude) / pow(2, CAST(floor(log2(abs(fields.location.longitude))) AS INTEGER)) >= 2 THEN CAST(floor(log2(abs(fields.location.longitude))) AS INTEGER) + 1 WHEN abs(fields.location.longitude) / pow(2, CAST(floor(log2(abs(fields.location.longitude))) AS INTEGER)) < 1 THEN CAST(floor(log2(abs(fields.location.longitude))) AS INTEGER) - 1 ELSE CAST(floor(log2(abs(fields.location.longitude))) AS INTEGER) END) + 1023 AS UBIGINT) << 52) + CAST((abs(fields.location.longitude) / pow(2, (CASE WHEN abs(fields.location.longitude) / pow(2, CAST(floor(log2(abs(fields.location.longitude))) AS INTEGER)) >= 2 THEN CAST(floor(log2(abs(fields.location.longitude))) AS INTEGER) + 1 WHEN abs(fields.location.longitude) / pow(2, CAST(floor(log2(abs(fields.location.longitude))) AS INTEGER)) < 1 THEN CAST(floor(log2(abs(fields.location.longitude))) AS INTEGER) - 1 ELSE CAST(floor(log2(abs(fields.location.longitude))) AS INTEGER) END)) - 1) * 4503599627370496 AS UBIGINT) END) + CAST(9223372036854775808 AS UBIGINT) ELSE (CASE WHEN abs(fields.location.longitude) = 0 THEN CAST(0 AS UBIGINT) WHEN abs(fields.location.longitude) < pow(2, -1022) THEN CAST(abs(fields.location.longitude) * pow(2, 1074) AS UBIGINT) ELSE (CAST((CASE WHEN abs(fields.location.longitude) / pow(2, CAST(floor(log2(abs(fields.location.longitude))) AS INTEGER)) >= 2 THEN CAST(floor(log2(abs(fields.location.longitude))) AS INTEGER) + 1 WHEN abs(fields.location.longitude) / pow(2, CAST(floor(log2(abs(fields.location.longitude))) AS INTEGER)) < 1 THEN CAST(floor(log2(abs(fields.location.longitude))) AS INTEGER) - 1 ELSE CAST(floor(log2(abs(fields.location.longitude))) AS INTEGER) END) + 1023 AS UBIGINT) << 52) + CAST((abs(fields.location.longitude) / pow(2, (CASE WHEN abs(fields.location.longitude) / pow(2, CAST(floor(log2(abs(fields.location.longitude))) AS INTEGER)) >= 2 THEN CAST(floor(log2(abs(fields.location.longitude))) AS INTEGER) + 1 WHEN abs(fields.location.longitude) / pow(2, CAST(floor(log2(abs(fields.location.longitude))) AS INTEGER)) < 1 THEN CAST(floor(log2(abs(fields.location.longitude))) AS INTEGER) - 1 ELSE CAST(floor(log2(abs(fields.location.longitude))) AS INTEGER) END)) - 1) * 4503599627370496 AS UBIGINT) END) END))) END) || encode('meta') || (CASE WHEN fields.meta IS NULL THEN from_hex('06') ELSE from_hex('0a') || encode('client') || (CASE WHEN fields.meta.client IS NULL THEN from_hex('06') ELSE from_hex('01') || encode(fields.meta.client) END) || encode('note') || (CASE WHEN fields.meta.note IS NULL THEN from_hex('06') ELSE from_hex('01') || encode(fields.meta.note) END) || encode('revision') || (CASE WHEN fields.meta.revision IS NULL THEN from_hex('06') ELSE from_hex('02') || from_hex(printf('%016x', CAST(fields.meta.revision AS BIGINT))) END) END) || encode('owner') || (CASE WHEN fields.owner IS NULL THEN from_hex('06') ELSE from_hex('07') || encode(fields.owner) END) || encode('payload') || (CASE WHEN fields.payload IS NULL THEN from_hex('06') ELSE from_hex('01') || encode(fields.payload) END) || encode('stage') || (CASE WHEN fields.stage IS NULL THEN from_hex('06') ELSE from_hex('01') || encode(fields.stage) END) || encode('status') || (CASE WHEN fields.status IS NULL THEN from_hex('06') ELSE from_hex('01') || encode(fields.status) END) || encode('tags') || (CASE WHEN fields.tags IS NULL THEN from_hex('06') ELSE from_hex('09') || list_reduce(list_transform(fields.tags, lambda t: CASE WHEN t IS NULL THEN from_hex('06') ELSE from_hex('01') || encode(t) END), lambda acc, b: acc || b, from_hex('')) END) || encode('time') || (CASE WHEN fields.time IS NULL THEN from_hex('06') ELSE from_hex('02') || from_hex(printf('%016x', CAST(fields.time AS BIGINT))) END) || encode('updatedDuring') || (CASE WHEN fields.updatedDuring IS NULL THEN from_hex('06') ELSE from_hex('04') || CASE WHEN fields.updatedDuring THEN from_hex('01') ELSE from_hex('00') END END)) END), '0') = '' THEN '0' ELSE ltrim((CASE WHEN fields IS NULL THEN NULL ELSE sha256(encode('amount') || (CASE WHEN fields.amount IS NULL THEN from_hex('06') ELSE from_hex('03') || from_hex(printf('%016x', (CASE WHEN signbit(fields.amount) THEN (CASE WHEN abs(fields.amount) = 0 THEN CAST(0 AS UBIGINT) WHEN abs(fields.amount) < pow(2, -1022) THEN CAST(abs(fields.amount) * pow(2, 1074) AS UBIGINT) ELSE (CAST((CASE WHEN abs(fields.amount) / pow(2, CAST(floor(log2(abs(fields.amount))) AS INTEGER)) >= 2 THEN CAST(floor(log2(abs(fields.amount))) AS INTEGER) + 1 WHEN abs(fields.amount) / pow(2, CAST(floor(log2(abs(fields.amount))) AS INTEGER)) < 1 THEN CAST(floor(log2(abs(fields.amount))) AS INTEGER) - 1 ELSE CAST(floor(log2(abs(fields.amount))) AS INTEGER) END) + 1023 AS UBIGINT) << 52) + CAST((abs(fields.amount) / pow(2, (CASE WHEN abs(fields.amount) / pow(2, CAST(floor(log2(abs(fields.amount))) AS INTEGER)) >= 2 THEN CAST(floor(log2(abs(fields.amount))) AS INTEGER) + 1 WHEN abs(fields.amount) / pow(2, CAST(floor(log2(abs(fields.amount))) AS INTEGER)) < 1 THEN CAST(floor(log2(abs(fields.amount))) AS INTEGER) - 1 ELSE CAST(floor(log2(abs(fields.amount))) AS INTEGER) END)) - 1) * 4503599627370496 AS UBIGINT) END) + CAST(9223372036854775808 AS UBIGINT) ELSE (CASE WHEN abs(fields.amount) = 0 THEN CAST(0 AS UBIGINT) WHEN abs(fields.amount) < pow(2, -1022) THEN CAST(abs(fields.amount) * pow(2, 1074) AS UBIGINT) ELSE (CAST((CASE WHEN abs(fields.amount) / pow(2, CAST(floor(log2(abs(fields.amount))) AS INTEGER)) >= 2 THEN CAST(floor(log2(abs(fields.amount))) AS INTEGER) + 1 WHEN abs(fields.amount) / pow(2, CAST(floor(log2(abs(fields.amount))) AS INTEGER)) < 1 THEN CAST(floor(log2(abs(fields.amount))) AS INTEGER) - 1 ELSE CAST(floor(log2(abs(fields.amount))) AS INTEGER) END) + 1023 AS UBIGINT) << 52) + CAST((abs(fields.amount) / pow(2, (CASE WHEN abs(fields.amount) / pow(2, CAST(floor(log2(abs(fields.amount))) AS INTEGER)) >= 2 THEN CAST(floor(log2(abs(fields.amount))) AS INTEGER) + 1 WHEN abs(fields.amount) / pow(2, CAST(floor(log2(abs(fields.amount))) AS INTEGER)) < 1 THEN CAST(floor(log2(abs(fields.amount))) AS INTEGER) - 1 ELSE CAST(floor(log2(abs(fields.amount))) AS INTEGER) END)) - 1) * 4503599627370496 AS UBIGINT) END) END))) END) || encode('blob') || (CASE WHEN fields.blob IS NULL THEN from_hex('06') ELSE from_hex('0b') || fields.blob END) || encode('created_at') || (CASE WHEN fields.created_at IS NULL THEN from_hex('06') ELSE from_hex('05') || from_hex(printf('%016x', CAST(((epoch_us(fields.created_at)) - (((epoch_us(fields.created_at)) % 1000000) + 1000000) % 1000000) // 1000000 AS BIGINT))) || from_hex(printf('%08x', CAST((((epoch_us(fields.created_at)) % 1000000) + 1000000) % 1000000 * 1000 AS INTEGER))) END) || encode('location') || (CASE WHEN fields.location IS NULL THEN from_hex('06') ELSE from_hex('08') || from_hex(printf('%016x', (CASE WHEN signbit(fields.location.latitude) THEN (CASE WHEN abs(fields.location.latitude) = 0 THEN CAST(0 AS UBIGINT) WHEN abs(fields.location.latitude) < pow(2, -1022) THEN CAST(abs(fields.location.latitude) * pow(2, 1074) AS UBIGINT) ELSE (CAST((CASE WHEN abs(fields.location.latitude) / pow(2, CAST(floor(log2(abs(fields.location.latitude))) AS INTEGER)) >= 2 THEN CAST(floor(log2(abs(fields.location.latitude))) AS INTEGER) + 1 WHEN abs(fields.location.latitude) / pow(2, CAST(floor(log2(abs(fields.location.latitude))) AS INTEGER)) < 1 THEN CAST(floor(log2(abs(fields.location.latitude))) AS INTEGER) - 1 ELSE CAST(floor(log2(abs(fields.location.latitude))) AS INTEGER) END) + 1023 AS UBIGINT) << 52) + CAST((abs(fields.location.latitude) / pow(2, (CASE WHEN abs(fields.location.latitude) / pow(2, CAST(floor(log2(abs(fields.location.latitude))) AS INTEGER)) >= 2 THEN CAST(floor(log2(abs(fields.location.latitude))) AS INTEGER) + 1 WHEN abs(fields.location.latitude) / pow(2, CAST(floor(log2(abs(fields.location.latitude))) AS INTEGER)) < 1 THEN CAST(floor(log2(abs(fields.location.latitude))) AS INTEGER) - 1 ELSE CAST(floor(log2(abs(fields.location.latitude))) AS INTEGER) END)) - 1) * 4503599627370496 AS UBIGINT) END) + CAST(9223372036854775808 AS UBIGINT) ELSE (CASE WHEN abs(fields.location.latitude) = 0 THEN CAST(0 AS UBIGINT) WHEN abs(fields.location.latitude) < pow(2, -1022) THEN CAST(abs(fields.location.latitude) * pow(2, 1074) AS UBIGINT) ELSE (CAST((CASE WHEN abs(fields.location.latitude) / pow(2, CAST(floor(log2(abs(fields.location.latitude))) AS INTEGER)) >= 2 THEN CAST(floor(log2(abs(fields.location.latitude))) AS INTEGER) + 1 WHEN abs(fields.location.latitude) / pow(2, CAST(floor(log2(abs(fields.location.latitude))) AS INTEGER)) < 1 THEN CAST(floor(log2(abs(fields.location.latitude))) AS INTEGER) - 1 ELSE CAST(floor(log2(abs(fields.location.latitude))) AS INTEGER) END) + 1023 AS UBIGINT) << 52) + CAST((abs(fields.location.latitude) / pow(2, (CASE WHEN abs(fields.location.latitude) / pow(2, CAST(floor(log2(abs(fields.location.latitude))) AS INTEGER)) >= 2 THEN CAST(floor(log2(abs(fields.location.latitude))) AS INTEGER) + 1 WHEN abs(fields.location.latitude) / pow(2, CAST(floor(log2(abs(fields.location.latitude))) AS INTEGER)) < 1 THEN CAST(floor(log2(abs(fields.location.latitude))) AS INTEGER) - 1 ELSE CAST(floor(log2(abs(fields.location.latitude))) AS INTEGER) END)) - 1) * 4503599627370496 AS UBIGINT) END) END))) || from_hex(printf('%016x', (CASE WHEN signbit(fields.location.longitude) THEN (CASE WHEN abs(fields.location.longitude) = 0 THEN CAST(0 AS UBIGINT) WHEN abs(fields.location.longitude) < pow(2, -1022) THEN CAST(abs(fields.location.longitude) * pow(2, 1074) AS UBIGINT) ELSE (CAST((CASE WHEN abs(fields.location.longitude) / pow(2, CAST(floor(log2(abs(fields.location.longitude))) AS INTEGER)) >= 2 THEN CAST(floor(log2(abs(fields.location.longitude))) AS INTEGER) + 1 WHEN abs(fields.location.longitude) / pow(2, CAST(floor(log2(abs(fields.location.longitude))) AS INTEGER)) < 1 THEN CAST(floor(log2(abs(fields.location.longitude))) AS INTEGER) - 1 ELSE CAST(floor(log2(abs(fields.location.longitude))) AS INTEGER) END) + 1023 AS UBIGINT) << 52) + CAST((abs(fields.location.longitude) / pow(2, (CASE WHEN abs(fields.location.longitude) / pow(2, CAST(floor(log2(abs(fields.location.longitude))) AS INTEGER)) >= 2 THEN CAST(floor(log2(abs(fields.location.longitude))) AS INTEGER) + 1 WHEN abs(fields.location.longitude) / pow(2, CAST(floor(log2(abs(fields.location.longitude))) AS INTEGER)) < 1 THEN CAST(floor(log2(abs(fields.location.longitude))) AS INTEGER) - 1 ELSE CAST(floor(log2(abs(fields.location.longitude))) AS INTEGER) END)) - 1) * 4503599627370496 AS UBIGINT) END) + CAST(9223372036854775808 AS UBIGINT) ELSE (CASE WHEN abs(fields.location.longitude) = 0 THEN CAST(0 AS UBIGINT) WHEN abs(fields.location.longitude) < pow(2, -1022) THEN CAST(abs(fields.location.longitude) * pow(2, 1074) AS UBIGINT) ELSE (CAST((CASE WHEN abs(fields.location.longitude) / pow(2, CAST(floor(log2(abs(fields.location.longitude))) AS INTEGER)) >= 2 THEN CAST(floor(log2(abs(fields.location.longitude))) AS INTEGER) + 1 WHEN abs(fields.location.longitude) / pow(2, CAST(floor(log2(abs(fields.location.longitude))) AS INTEGER)) < 1 THEN CAST(floor(log2(abs(fields.location.longitude))) AS INTEGER) - 1 ELSE CAST(floor(log2(abs(fields.location.longitude))) AS INTEGER) END) + 1023 AS UBIGINT) << 52) + CAST((abs(fields.location.longitude) / pow(2, (CASE WHEN abs(fields.location.longitude) / pow(2, CAST(floor(log2(abs(fields.location.longitude))) AS INTEGER)) >= 2 THEN CAST(floor(log2(abs(fields.location.longitude))) AS INTEGER) + 1 WHEN abs(fields.location.longitude) / pow(2, CAST(floor(log2(abs(fields.location.longitude))) AS INTEGER)) < 1 THEN CAST(floor(log2(abs(fields.location.longitude))) AS INTEGER) - 1 ELSE CAST(floor(log2(abs(fields.location.longitude))) AS INTEGER) END)) - 1) * 4503599627370496 AS UBIGINT) END) END))) END) || encode('meta') || (CASE WHEN fields.meta IS NULL THEN from_hex('06') ELSE from_hex('0a') || encode('client') || (CASE WHEN fields.meta.client IS NULL THEN from_hex('06') ELSE from_hex('01') || encode(fields.meta.client) END) || encode('note') || (CASE WHEN fields.meta.note IS NULL THEN from_hex('06') ELSE from_hex('01') || encode(fields.meta.note) END) || encode('revision') || (CASE WHEN fields.meta.revision IS NULL THEN from_hex('06') ELSE from_hex('02') || from_hex(printf('%016x', CAST(fields.meta.revision AS BIGINT))) END) END) || encode('owner') || (CASE WHEN fields.owner IS NULL THEN from_hex('06') ELSE from_hex('07') || encode(fields.owner) END) || encode('payload') || (CASE WHEN fields.payload IS NULL THEN from_hex('06') ELSE from_hex('01') || encode(fields.payload) END) || encode('stage') || (CASE WHEN fields.stage IS NULL THEN from_hex('06') ELSE from_hex('01') || encode(fields.stage) END) || encode('status') || (CASE WHEN fields.status IS NULL THEN from_hex('06') ELSE from_hex('01') || encode(fields.status) END) || encode('tags') || (CASE WHEN fields.tags IS NULL THEN from_hex('06') ELSE from_hex('09') || list_reduce(list_transform(fields.tags, lambda t: CASE WHEN t IS NULL THEN from_hex('06') ELSE from_hex('01') || encode(t) END), lambda acc, b: acc || b, from_hex('')) END) || encode('time') || (CASE WHEN fields.time IS NULL THEN from_hex('06') ELSE from_hex('02') || from_hex(printf('%016x', CAST(fields.time AS BIGINT))) END) || encode('updatedDuring') || (CASE WHEN fields.updatedDuring IS NULL THEN from_hex('06') ELSE from_hex('04') || CASE WHEN fields.updatedDuring THEN from_hex('01') ELSE from_hex('00') END END)) END), '0') END) AS content_hash, from_snapshot FROM final
