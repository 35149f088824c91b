WITH history AS (
    SELECT id, image, updated_at FROM candidates
    WHERE updated_at IS NOT NULL AND contains(image, '://')
),
newest AS (
    SELECT * FROM history
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, image) = 1
),
moves AS (
    SELECT id, n.image, h.image AS previous_image, h.updated_at
    FROM newest n JOIN history h USING (id)
    WHERE h.updated_at < n.updated_at AND h.image <> n.image
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY h.updated_at DESC, h.image) = 1
),
changes AS (
    SELECT id, image, previous_image, min(h.updated_at) AS changed_at
    FROM moves m JOIN history h USING (id, image)
    WHERE h.updated_at > m.updated_at GROUP BY ALL
),
renders AS (
    SELECT synid AS id, 'thumbnail' AS asset, rendered_at FROM identified WHERE has_thumbnail
    UNION ALL
    SELECT synid, 'minerva', rendered_at FROM identified WHERE has_minerva
)
SELECT id, asset, image, previous_image, changed_at, max(rendered_at) AS last_rendered_at
FROM changes JOIN renders USING (id)
GROUP BY ALL HAVING last_rendered_at < changed_at
