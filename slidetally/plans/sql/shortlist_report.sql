SELECT 'total' AS section, unnest(['files', 'thumbnail', 'minerva']) AS label,
       unnest([count(*), count(*) FILTER (miniature), count(*) FILTER (minerva)]) AS files,
       unnest([1, 2, 3])::BIGINT AS place
FROM backlog HAVING count(*) > 0
UNION ALL
SELECT 'type', "type", count(*), rank() OVER (ORDER BY count(*) DESC) FROM backlog GROUP BY "type"
UNION ALL
SELECT 'center', center, count(*), rank() OVER (ORDER BY count(*) DESC) FROM backlog GROUP BY center
