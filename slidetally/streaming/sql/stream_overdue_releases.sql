WITH firsts AS (
    SELECT id, min(released_at) AS released_at,
           (SELECT min(rendered_at) FROM identified WHERE synid = id AND has_thumbnail) AS first_thumbnail_at
    FROM candidates GROUP BY id
)
SELECT * FROM firsts
WHERE released_at + INTERVAL 168 HOUR < (SELECT max(rendered_at) FROM asset_records)
  AND coalesce(first_thumbnail_at > released_at + INTERVAL 168 HOUR, true)
