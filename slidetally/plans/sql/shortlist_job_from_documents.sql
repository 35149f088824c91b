SELECT nullif(id, '') AS id, image, he, "convert", nullif("type", '') AS "type",
       nullif(center, '') AS center, miniature, minerva, cloud_provider
FROM (
    SELECT *,
           id NOT IN (SELECT synid FROM all_records WHERE synid <> '' AND has_thumbnail) AS miniature,
           id NOT IN (SELECT synid FROM all_records WHERE synid <> '' AND has_minerva) AS minerva
    FROM candidates)
WHERE (miniature OR minerva) AND cloud_provider = 'gs'
