SELECT id, image, "type", center, miniature, minerva FROM backlog
WHERE id NOT IN (
    SELECT id FROM attempts
    WHERE submitted_at >= (SELECT max(submitted_at) FROM sheet_submissions) - INTERVAL 336 HOUR)
