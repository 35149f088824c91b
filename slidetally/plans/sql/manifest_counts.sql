SELECT (SELECT count(*) FROM asset_records) AS records, count(*) AS identified,
       count(*) FILTER (has_thumbnail) AS with_thumbnail, count(*) FILTER (has_minerva) AS with_minerva,
       count(DISTINCT synid) FILTER (has_thumbnail) AS thumbnail_ids,
       count(DISTINCT synid) FILTER (has_minerva) AS minerva_ids
FROM identified
