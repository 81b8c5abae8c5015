SELECT employee_id, gender,
       CASE WHEN lower(gender) = 'f' OR regexp_matches(lower(gender), 'f.m|w.m') THEN 'Female'
            WHEN lower(gender) = 'm' OR regexp_matches(lower(gender), 'ma|m.l') THEN 'Male'
            ELSE 'Unknown' END AS gender_class
FROM employees
