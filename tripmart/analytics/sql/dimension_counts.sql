SELECT dimension AS tabla, count(*) AS total FROM members GROUP BY dimension
