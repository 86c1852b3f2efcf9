WITH refs AS (
    SELECT name, fields.owner AS owner,
           CASE WHEN contains(fields.owner, '/documents/') THEN substr(fields.owner, instr(fields.owner, '/documents/') + 11) END AS target
    FROM dest_docs WHERE fields.owner IS NOT NULL
), src AS (
    SELECT DISTINCT substr(name, instr(name, '/documents/') + 11) AS path FROM source_docs WHERE contains(name, '/documents/')
), dst AS (
    SELECT DISTINCT substr(name, instr(name, '/documents/') + 11) AS path FROM dest_docs WHERE contains(name, '/documents/')
)
SELECT name, owner, coalesce(target IN (SELECT path FROM src), false) AS in_source
FROM refs WHERE target IS NULL OR target NOT IN (SELECT path FROM dst)
