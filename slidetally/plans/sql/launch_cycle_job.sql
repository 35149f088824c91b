WITH trial AS (SELECT * FROM backlog WHERE id <> '' AND cloud_provider = 'gs')
SELECT 'Aa01' AS run_id, 'next' AS revision, 'spot-large' AS compute_env,
       id, nullif(image, '') AS image, miniature, minerva
FROM trial
UNION ALL
SELECT 'Aa02', 'main', 'reserved', id, nullif(image, ''), miniature, minerva
FROM backlog WHERE id <> '' AND id NOT IN (SELECT id FROM trial)
