SELECT asset, uri, count(DISTINCT synid) AS ids, count(*) AS records,
       arg_min(synid, record_pos) AS first_synid
FROM claims GROUP BY asset, uri HAVING ids > 1
