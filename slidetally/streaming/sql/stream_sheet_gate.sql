SELECT id, submission_id, image,
       count(DISTINCT submission_id) OVER (PARTITION BY id) AS submissions,
       min(submitted_at) OVER (PARTITION BY id) AS first_submitted_at
FROM sheet_rows WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY submitted_at DESC, submission_id DESC, row_no DESC) = 1
