WITH marked AS (
    SELECT *, uri IS DISTINCT FROM lag(uri) OVER (PARTITION BY synid, asset ORDER BY record_pos) AS starts
    FROM claims
),
numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY synid, asset ORDER BY record_pos) AS version_no
    FROM marked
)
SELECT synid, asset, version_no, uri, min(record_pos) AS from_pos,
       lead(min(record_pos)) OVER (PARTITION BY synid, asset ORDER BY version_no) AS until_pos,
       count(*) AS records
FROM numbered GROUP BY synid, asset, version_no, uri
