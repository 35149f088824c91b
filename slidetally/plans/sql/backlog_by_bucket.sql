WITH located AS (
    SELECT *, cloud_provider AS provider, regexp_extract(image, '(?:s3|gs)://([^/]*)', 1) AS bucket,
           row_number() OVER (PARTITION BY image ORDER BY file_size DESC NULLS LAST) = 1 AS is_largest
    FROM backlog WHERE cloud_provider IS NOT NULL
)
SELECT provider, bucket, count(*) AS files, count(DISTINCT center) AS centers,
       count(DISTINCT image) AS objects, coalesce(sum(file_size) FILTER (is_largest), 0)::BIGINT AS bytes
FROM located GROUP BY provider, bucket
