WITH traits AS (
    SELECT entity_id AS id, min(imaging_assay_type) AS assay,
           length(abs(max(file_size))::VARCHAR) AS digits,
           bool_or(filename LIKE '%.ome.tif' OR filename LIKE '%.ome.tiff') AS ome
    FROM imaging_level2 GROUP BY entity_id
),
timed AS (
    SELECT submission_id, id, (epoch_us(min(rendered_at)) - epoch_us(submitted_at)) / 60e6 AS took
    FROM attempts a LEFT JOIN identified r
      ON synid = id AND a.run_id = r.run_id AND (thumbnail <> '' OR minerva <> '')
     AND rendered_at >= submitted_at AND rendered_at < submitted_at + INTERVAL 24 HOUR
    GROUP BY submission_id, id, submitted_at
),
compared AS (
    SELECT revision, compute_env, took, avg(took) OVER alike AS usual_minutes,
           avg((took IS NULL)::INTEGER) OVER alike AS usual_rate
    FROM timed JOIN sheet_submissions USING (submission_id) LEFT JOIN traits USING (id)
    WINDOW alike AS (PARTITION BY assay, digits, ome IS TRUE)
)
SELECT revision, compute_env, count(*) AS attempts, count(*) - count(took) AS failed,
       avg((took IS NULL)::INTEGER) AS failure_rate, avg(usual_rate) AS expected_failure_rate,
       avg(took) AS mean_minutes, avg(usual_minutes) FILTER (took IS NOT NULL) AS expected_minutes
FROM compared GROUP BY ALL
