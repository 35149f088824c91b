SELECT "type", count(*) AS files FROM backlog GROUP BY "type" ORDER BY files DESC, "type"
