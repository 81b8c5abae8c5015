SELECT DISTINCT reading_id, [10 * x, 15 * y, 20 * z] AS weighted,
       [coalesce(v / nullif(abs(x) + abs(y) + abs(z), 0), 0) FOR v IN [x, y, z]] AS unit_l1,
       [x, x * x, y, x * y, y * y, z, x * z, y * z, z * z] AS polynomial
FROM activity_readings
WHERE isfinite(x) AND isfinite(y) AND isfinite(z)
