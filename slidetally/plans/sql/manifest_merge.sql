SELECT synid, n.thumbnail, n.minerva, n.file_id,
       CASE WHEN n.file_id IS NULL THEN 'untouched'
            WHEN o.record_pos IS NULL THEN 'inserted'
            WHEN n.thumbnail IS NOT DISTINCT FROM o.thumbnail
             AND n.minerva IS NOT DISTINCT FROM o.minerva THEN 'unchanged'
            ELSE 'updated' END AS outcome
FROM lookup_entries n LEFT JOIN stored_lookup o USING (synid)
QUALIFY 1 = row_number() OVER (
    PARTITION BY synid
    ORDER BY n.published_at DESC NULLS LAST, n.file_id DESC NULLS LAST, n.record_pos DESC)
