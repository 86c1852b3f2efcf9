SELECT DISTINCT split_part(substr(name, strpos(name, '/documents/') + 11), '/', 1) AS collection
FROM source_docs WHERE contains(name, '/documents/')
