SELECT file_id, status,
       if(status = 'accepted', count(record), NULL) AS records,
       if(status = 'accepted', count(*) FILTER (synid <> '' AND has_thumbnail), NULL) AS with_thumbnail,
       if(status = 'accepted', count(*) FILTER (synid <> '' AND has_minerva), NULL) AS with_minerva
FROM checked_documents LEFT JOIN fetched_records USING (file_id)
GROUP BY file_id, status
