SELECT nullif(id, '') AS id, image, he, "convert", nullif("type", '') AS "type",
       nullif(center, '') AS center, miniature, minerva, cloud_provider
FROM backlog WHERE cloud_provider = 's3'
