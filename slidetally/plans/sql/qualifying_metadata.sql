SELECT * FROM imaging_level2 WHERE imaging_assay_type <> 'MERFISH' AND center <> 'Pilot Center'
