SELECT file_id, record_pos AS record_no, synid, thumbnail, minerva, has_thumbnail, has_minerva
FROM fetched_records
