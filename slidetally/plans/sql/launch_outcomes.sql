SELECT s.submission_id, s.run_id, count(DISTINCT id) AS listed,
       count(DISTINCT id) FILTER (thumbnail <> '') AS got_thumbnail,
       count(DISTINCT id) FILTER (minerva <> '') AS got_minerva,
       count(DISTINCT id) - count(DISTINCT id) FILTER (thumbnail <> '' OR minerva <> '') AS got_nothing,
       max(rendered_at) AS last_result_at
FROM checked_sheets s
LEFT JOIN attempts a USING (submission_id)
LEFT JOIN identified r ON r.synid = a.id AND r.run_id = a.run_id
      AND rendered_at >= a.submitted_at AND rendered_at < a.submitted_at + INTERVAL 24 HOUR
WHERE status = 'valid' GROUP BY s.submission_id, s.run_id
