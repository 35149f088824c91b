SELECT id, image, filename, center,
       CASE WHEN coalesce(image, '') = '' THEN 'missing'
            WHEN cloud_provider IS NULL THEN 'no_provider'
            WHEN left(image, 5) NOT IN ('s3://', 'gs://') THEN 'provider_inside'
            WHEN "convert" = (image LIKE '%.ome.tif' OR image LIKE '%.ome.tiff') THEN 'suffix_mismatch'
       END AS problem
FROM backlog WHERE problem IS NOT NULL
