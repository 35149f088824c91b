SELECT id, synid, bool_or(miniature AND has_thumbnail) AS gives_thumbnail,
       bool_or(b.minerva AND has_minerva) AS gives_minerva, count(*) AS records
FROM (SELECT DISTINCT id, miniature, minerva FROM backlog) b
JOIN identified ON id = regexp_replace(lower(trim(synid, ' ')), '\.[0-9]+$', '') AND id <> synid
GROUP BY id, synid HAVING gives_thumbnail OR gives_minerva
