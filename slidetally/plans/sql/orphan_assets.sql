SELECT synid,
       CASE WHEN synid IN (SELECT entity_id FROM entities) THEN 'not_qualified'
            WHEN synid IN (SELECT entity_id FROM imaging_level2) THEN 'not_released'
            ELSE 'unknown' END AS reason,
       count(*) AS records, bool_or(has_thumbnail) AS has_thumbnail,
       bool_or(has_minerva) AS has_minerva, max(record_pos) AS last_pos
FROM identified
WHERE (has_thumbnail OR has_minerva) AND synid NOT IN (SELECT id FROM candidates)
GROUP BY synid
