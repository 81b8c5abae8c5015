SELECT ['both', 'activity', 'model', 'all'][grouping(activity, device_model) + 1] AS grain,
       activity, device_model, count(*) AS n_readings,
       avg(x) AS mean_x, avg(y) AS mean_y, avg(z) AS mean_z,
       if(activity IS NULL OR device_model IS NULL, NULL, avg(x)) AS history_mean_x
FROM activity_readings
WHERE isfinite(x) AND isfinite(y) AND isfinite(z)
GROUP BY CUBE (activity, device_model)
HAVING count(*) > 0
