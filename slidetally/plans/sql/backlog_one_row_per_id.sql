SELECT id, image, he, "convert", "type", center, miniature, minerva, cloud_provider,
       count(*) OVER (PARTITION BY id) AS copies
FROM backlog
QUALIFY 1 = row_number() OVER (
    PARTITION BY id
    ORDER BY updated_at DESC NULLS LAST, image NULLS LAST, filename NULLS LAST, "type", center)
