SELECT id, count(DISTINCT submission_id) AS launches, min(submitted_at) AS first_submitted_at,
       max(submitted_at) AS last_submitted_at, miniature, minerva
FROM backlog JOIN attempts USING (id)
GROUP BY id, miniature, minerva HAVING launches >= 3
