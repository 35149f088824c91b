SELECT id, count(*) AS copies, miniature, minerva FROM backlog GROUP BY ALL
