SELECT synid, bool_or(has_thumbnail) AS has_thumbnail, bool_or(has_minerva) AS has_minerva,
       arg_max(thumbnail, record_pos) FILTER (thumbnail <> '') AS thumbnail,
       arg_max(minerva, record_pos) FILTER (minerva <> '') AS minerva
FROM identified GROUP BY synid
