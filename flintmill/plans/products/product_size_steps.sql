SELECT p_partkey,
       unnest(CASE WHEN p_size IS NULL THEN [NULL] ELSE range(p_size) END)::INT AS step_no,
       p_name, p_size
FROM part
