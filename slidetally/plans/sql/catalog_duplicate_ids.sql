SELECT id, entity_rows, count(*) // entity_rows AS metadata_rows, count(*) AS candidates,
       count(DISTINCT [image]) AS paths, count(DISTINCT "type") AS types,
       count(DISTINCT center) AS centers, count(DISTINCT [image, "type", center]) > 1 AS conflicting
FROM candidates JOIN (
    SELECT entity_id AS id, count(*) AS entity_rows FROM entities
    WHERE component = 'ImagingLevel2' GROUP BY ALL) USING (id)
GROUP BY id, entity_rows HAVING count(*) > 1
