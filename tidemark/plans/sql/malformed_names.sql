SELECT 'source' AS side, name FROM source_docs WHERE NOT contains(name, '/documents/')
UNION ALL
SELECT 'destination', name FROM dest_docs WHERE NOT contains(name, '/documents/')
