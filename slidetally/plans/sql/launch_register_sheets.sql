SELECT run_id, submission_id, 'samplesheet_' || run_id AS dataset_name,
       output_bucket || '/run_' || run_id AS outdir, data_rows AS row_count,
       count(*) OVER (PARTITION BY run_id) - 1 AS replaced
FROM checked_sheets WHERE status = 'valid'
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY submitted_at DESC, submission_id DESC) = 1
