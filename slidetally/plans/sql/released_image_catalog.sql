SELECT e.entity_id AS id, i.entity_id IS NOT NULL AS has_metadata, filename,
       cloud_storage_path AS image, imaging_assay_type AS "type", center
FROM entities e LEFT JOIN imaging_level2 i ON e.entity_id = i.entity_id
WHERE component = 'ImagingLevel2'
