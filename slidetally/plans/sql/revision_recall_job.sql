WITH current_assets AS (
    SELECT synid AS id, asset, max(record_pos) AS record_pos FROM claims GROUP BY ALL
),
makers AS (
    SELECT c.id, asset, s.submission_id, s.submitted_at, s.image
    FROM current_assets c JOIN asset_records r USING (record_pos)
    JOIN sheet_rows s ON s.id = c.id AND s.run_id = r.run_id
     AND rendered_at >= submitted_at AND rendered_at < submitted_at + INTERVAL 24 HOUR
    QUALIFY 1 = row_number() OVER (
        PARTITION BY c.id, asset ORDER BY submitted_at DESC, submission_id DESC, row_no DESC)
)
SELECT id, first(image ORDER BY m.submitted_at DESC, m.submission_id DESC) AS image,
       bool_or(asset = 'thumbnail') AS miniature, bool_or(asset = 'minerva') AS minerva,
       first(m.submission_id ORDER BY m.submitted_at DESC, m.submission_id DESC) AS submission_id
FROM makers m JOIN sheet_submissions USING (submission_id)
WHERE revision = 'next' GROUP BY id
