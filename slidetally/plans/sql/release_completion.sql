WITH debuts AS (
    SELECT id, data_release, released_at FROM candidates
    WHERE released_at IS NOT NULL AND data_release IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY released_at, data_release) = 1
)
SELECT data_release, count(*) AS ids,
       count(*) FILTER (complete_at <= released_at) AS at_release,
       count(*) FILTER (complete_at <= released_at + to_hours(7 * 24)) AS in_7_days,
       count(*) FILTER (complete_at <= released_at + to_hours(30 * 24)) AS in_30_days,
       count(*) FILTER (complete_at <= released_at + to_hours(90 * 24)) AS in_90_days,
       count(complete_at) AS ever
FROM debuts LEFT JOIN completions USING (id) GROUP BY data_release
