WITH distinct_rows AS (
    SELECT id, image, he, "convert", "type", center, miniature, minerva, cloud_provider, count(*) AS copies
    FROM backlog GROUP BY ALL
),
releases AS (
    SELECT entity_id AS id, count(*) AS times FROM entities WHERE component = 'ImagingLevel2' GROUP BY ALL
)
SELECT nullif(id, '') AS id, nullif(image, '') AS image, he, "convert", nullif("type", '') AS "type",
       nullif(center, '') AS center, miniature, minerva, cloud_provider
FROM (SELECT *, unnest(range(copies // times)) FROM distinct_rows JOIN releases USING (id))
