SELECT synid AS id, asset, count(*) AS records, count(*) FILTER (kind = 'NULL') AS null_values,
       max(record_pos) AS last_pos
FROM (
    SELECT synid, record_pos, unnest(['thumbnail', 'minerva']) AS asset,
           unnest([thumbnail, minerva]) AS uri,
           unnest([json_type(doc, '$.thumbnail'), json_type(doc, '$.minerva')]) AS kind
    FROM identified)
WHERE kind IS NOT NULL AND synid IN (SELECT id FROM candidates)
GROUP BY synid, asset HAVING count(*) FILTER (uri <> '') = 0
