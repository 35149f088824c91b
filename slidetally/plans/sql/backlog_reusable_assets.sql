WITH RECURSIVE reached(id, donor_id, hops) USING KEY (id) AS (
    SELECT id, id, 0 FROM completions
    UNION ALL
    SELECT other, min(donor_id), min(hops) + 1 FROM reached JOIN alias_links USING (id)
    WHERE other NOT IN (SELECT id FROM recurring.reached) GROUP BY other
)
SELECT * FROM reached WHERE id IN (SELECT id FROM backlog)
