SELECT count(*) AS files, count(*) FILTER (miniature) AS need_thumbnail,
       count(*) FILTER (minerva) AS need_minerva
FROM backlog
