WITH earlier_records AS (
    SELECT * FROM identified WHERE coalesce(rendered_at < '2025-07-01 00:00:00+00', true)
),
earlier AS (
    SELECT id, id NOT IN (SELECT synid FROM earlier_records WHERE has_thumbnail) AS miniature,
           id NOT IN (SELECT synid FROM earlier_records WHERE has_minerva) AS minerva
    FROM candidates WHERE coalesce(greatest(released_at, updated_at) < '2025-07-01 00:00:00+00', true)
),
needs_before AS (
    SELECT DISTINCT id, if(miniature, if(minerva, 'both', 'thumbnail'), 'minerva') AS needed_before
    FROM earlier WHERE miniature OR minerva
),
needs_now AS (
    SELECT DISTINCT id, if(miniature, if(minerva, 'both', 'thumbnail'), 'minerva') AS needed_now
    FROM backlog
)
SELECT *, CASE WHEN needed_before IS NULL THEN 'new' WHEN needed_now IS NULL THEN 'done'
               WHEN needed_before = needed_now THEN 'stuck' ELSE 'progressed' END AS status
FROM needs_before FULL JOIN needs_now USING (id)
