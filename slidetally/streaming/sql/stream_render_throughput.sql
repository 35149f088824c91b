SELECT timezone('UTC', rendered_at)::DATE AS day, count(*) AS results,
       count(*) FILTER (has_thumbnail) AS thumbnails, count(*) FILTER (has_minerva) AS stories,
       count(*) FILTER (NOT has_thumbnail AND NOT has_minerva) AS without_assets,
       count(DISTINCT synid) AS ids
FROM (SELECT DISTINCT record, run_id, rendered_at, synid, has_thumbnail, has_minerva FROM identified)
WHERE rendered_at IS NOT NULL GROUP BY 1
