SELECT * FROM (
    SELECT submission_id, row_no, id,
           CASE WHEN id IS NULL THEN 'no_id'
                WHEN image IS NULL THEN 'no_image'
                WHEN row_number() OVER (PARTITION BY submission_id, id ORDER BY row_no) > 1 THEN 'repeated_id'
                WHEN id NOT IN (SELECT id FROM candidates) THEN 'not_candidate'
                WHEN NOT EXISTS (FROM candidates c WHERE c.id = r.id AND c.image = r.image) THEN 'path_differs'
           END AS problem
    FROM sheet_rows r)
WHERE problem IS NOT NULL
