SELECT ['center_type', 'center', 'type', 'all'][grouping(f.center, f."type") + 1] AS grain,
       coalesce(f.center, '*') AS center, coalesce(f."type", '*') AS "type",
       count(DISTINCT id) AS ids,
       count(DISTINCT id) FILTER (NOT miniature) AS with_thumbnail,
       count(DISTINCT id) FILTER (NOT minerva) AS with_minerva,
       count(DISTINCT id) FILTER (NOT miniature AND NOT minerva) AS complete,
       complete / ids AS complete_share
FROM flagged f GROUP BY CUBE (f.center, f."type") HAVING ids > 0
