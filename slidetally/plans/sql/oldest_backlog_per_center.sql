SELECT center, row_number() OVER (PARTITION BY center ORDER BY min(released_at), id)::INTEGER AS place,
       id, min(released_at) AS waiting_since, miniature, minerva
FROM backlog WHERE released_at IS NOT NULL
GROUP BY center, id, miniature, minerva
QUALIFY place <= 10
