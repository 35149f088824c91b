SELECT row_number() OVER (ORDER BY record_pos) AS record_no, synid,
       CASE WHEN NOT has_thumbnail THEN 'absent' WHEN json_type(doc, '$.thumbnail') = 'NULL' THEN 'null'
            WHEN thumbnail = '' THEN 'empty' ELSE 'set' END AS thumbnail_state,
       CASE WHEN NOT has_minerva THEN 'absent' WHEN json_type(doc, '$.minerva') = 'NULL' THEN 'null'
            WHEN minerva = '' THEN 'empty' ELSE 'set' END AS minerva_state,
       list_unique(json_keys(doc))::INTEGER AS key_count
FROM stored_records
