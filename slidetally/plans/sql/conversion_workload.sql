SELECT "type", coalesce(lower(regexp_extract(filename, '\.([^./]*)$', 1)), '') AS suffix,
       count(*) AS files, count(*) - count(file_size) AS unsized,
       coalesce(sum(file_size), 0)::BIGINT AS bytes, max(file_size) AS largest
FROM backlog WHERE "convert" GROUP BY ALL
