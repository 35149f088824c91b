SELECT provider_option,
       if(count(id) > 0, 'valid', 'not_found') AS status,
       if(count(id) > 0, 'id,image,he,convert,type,center,miniature,minerva,cloud_provider', NULL) AS header,
       nullif(count(id), 0) AS row_count
FROM (VALUES ('all'), ('s3'), ('gs')) choices(provider_option)
LEFT JOIN backlog ON provider_option IN ('all', cloud_provider)
GROUP BY provider_option
