SELECT synid, count(*) AS records,
       bool_or(has_thumbnail) AS has_thumbnail, bool_or(has_minerva) AS has_minerva
FROM identified GROUP BY synid
