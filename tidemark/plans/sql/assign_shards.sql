WITH d AS (
  SELECT 'source' AS side, name FROM source_docs
  UNION ALL
  SELECT 'destination', name FROM dest_docs
),
c AS (
  SELECT side, name, substr(name, strpos(name, '/documents/') + 11) AS path FROM d
  WHERE contains(name, '/documents/') AND NOT contains(name, '_SyncJournal')
),
u AS (
  SELECT side, name, path,
         flatten(list_transform(string_split(path, ''), lambda ch:
           CASE WHEN unicode(ch) > 65535
                THEN [55296 + ((unicode(ch) - 65536) >> 10), 56320 + ((unicode(ch) - 65536) & 1023)]
                ELSE [unicode(ch)] END)) AS units
  FROM c
),
h AS (
  SELECT side, name, path,
         list_reduce(units, lambda acc, x: (acc * 31 + x) % 4294967296, CAST(0 AS BIGINT)) AS uh
  FROM u
)
SELECT side, name, path,
       CAST(abs((CASE WHEN uh >= 2147483648 THEN uh - 4294967296 ELSE uh END) % 100) AS INTEGER) AS shard
FROM h
