SELECT provider, sheet_no, max(id) AS first_id, min(id) AS last_id,
       count(DISTINCT id) AS ids, count(*) AS row_count
FROM (
    SELECT id, coalesce(cloud_provider, 'none') AS provider,
           (dense_rank() OVER (PARTITION BY cloud_provider ORDER BY id DESC) + 499) // 500 AS sheet_no
    FROM backlog)
GROUP BY provider, sheet_no
