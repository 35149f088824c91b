WITH openings AS (
    SELECT id, min(released_at) AS opened_at FROM candidates WHERE released_at IS NOT NULL GROUP BY id
),
moves AS (
    SELECT opened_at AS moment, 1 AS step FROM openings
    UNION ALL
    SELECT greatest(opened_at, complete_at), -1 FROM openings JOIN completions USING (id)
)
SELECT day, count(*) FILTER (step = 1) AS opened, count(*) FILTER (step = -1) AS closed,
       sum(sum(step)) OVER (ORDER BY day)::BIGINT AS still_open
FROM (SELECT timezone('UTC', moment)::DATE AS day, step FROM moves) GROUP BY day
