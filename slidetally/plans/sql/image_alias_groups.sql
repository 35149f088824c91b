WITH RECURSIVE reached(id, start) AS (
    SELECT id, id FROM alias_links
    UNION
    SELECT other, start FROM reached JOIN alias_links USING (id) WHERE start < other
),
members AS (SELECT id, min(start) AS group_id FROM reached GROUP BY id)
SELECT * FROM members JOIN (
    SELECT group_id, count(DISTINCT id) AS group_ids, count(DISTINCT path) AS group_paths
    FROM members JOIN registrations USING (id) GROUP BY group_id) USING (group_id)
