SELECT nullif(id, '') AS id, nullif(image, '') AS image, he, "convert", nullif("type", '') AS "type",
       nullif(center, '') AS center, miniature, minerva, cloud_provider,
       rank() OVER (ORDER BY backlog.id DESC) AS first_row
FROM backlog
