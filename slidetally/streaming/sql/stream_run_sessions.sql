WITH marked AS (
    SELECT *, rendered_at > lag(rendered_at) OVER (PARTITION BY run_id ORDER BY rendered_at)
                            + INTERVAL 60 MINUTE AS after_gap
    FROM stored_records WHERE run_id IS NOT NULL AND rendered_at IS NOT NULL
)
SELECT run_id, min(rendered_at) AS started_at, max(rendered_at) AS ended_at, count(*) AS records,
       count(*) FILTER (has_thumbnail OR has_minerva) AS with_assets
FROM (SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY run_id ORDER BY rendered_at) AS burst
      FROM marked)
GROUP BY run_id, burst
