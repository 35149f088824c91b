SELECT id, miniature, minerva, count(*) AS copies FROM backlog GROUP BY ALL
