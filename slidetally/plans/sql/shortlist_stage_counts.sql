SELECT provider_option,
       (SELECT count(*) FROM candidates) AS candidates,
       (SELECT count(*) FROM backlog) AS backlog,
       count(id) AS kept,
       count(*) FILTER (miniature) AS need_thumbnail,
       count(*) FILTER (minerva) AS need_minerva,
       count(id) = 0 AS nothing_to_do,
       count(id) > 10 AS sample_due
FROM (VALUES ('all'), ('s3'), ('gs')) choices(provider_option)
LEFT JOIN backlog ON provider_option IN ('all', cloud_provider)
GROUP BY provider_option
