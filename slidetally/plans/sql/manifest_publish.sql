SELECT row_number() OVER (
           ORDER BY file_id IS NOT NULL, published_at NULLS FIRST, file_id, record_pos
       ) AS record_no,
       synid, thumbnail, minerva, has_thumbnail, has_minerva,
       list_unique(json_keys(doc))::INTEGER AS key_count
FROM all_records WHERE doc = record
