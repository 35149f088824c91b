SELECT submission_id, id,
       greatest(min(rendered_at) FILTER (has_thumbnail), min(rendered_at) FILTER (has_minerva)) AS complete_since,
       max(rendered_at) AS last_rendered_at, count(*) AS earlier_records
FROM attempts JOIN identified ON id = synid AND rendered_at < submitted_at
WHERE has_thumbnail OR has_minerva
GROUP BY submission_id, id HAVING bool_or(has_thumbnail) AND bool_or(has_minerva)
