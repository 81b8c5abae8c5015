SELECT activity, count(*) AS n_readings FROM activity_readings GROUP BY activity
