SELECT entity_id AS id, cloud_storage_path AS image, imaging_assay_type = 'H&E' AS he,
       NOT regexp_matches(coalesce(filename, ''), '\.ome\.tiff?$') AS "convert",
       imaging_assay_type AS "type", center,
       nullif(regexp_extract(cloud_storage_path, '(s3|gs)://', 1), '') AS cloud_provider,
       entity_id || ': ' || imaging_assay_type || ' from ' || center AS label
FROM imaging_level2
WHERE entity_id IS NOT NULL AND imaging_assay_type <> 'MERFISH' AND center <> 'Pilot Center'
