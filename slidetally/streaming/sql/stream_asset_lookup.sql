SELECT synid, thumbnail, minerva, file_id, published_at FROM lookup_entries WHERE file_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY synid ORDER BY published_at DESC NULLS LAST, file_id DESC, record_pos DESC)
