SELECT center, count(*) AS files FROM backlog GROUP BY center ORDER BY files DESC, center
