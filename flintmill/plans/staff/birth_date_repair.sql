WITH fields AS (
    SELECT *, try_cast(regexp_extract(birth_day, '^ *([0-9]{1,4}) *$', 1) AS INT) AS d,
           try_cast(regexp_extract(birth_month, '^ *([0-9]{1,4}) *$', 1) AS INT) AS m,
           try_cast(regexp_extract(birth_year, '^ *([0-9]{1,4}) *$', 1) AS INT) AS y
    FROM employees
)
SELECT min(employee_id) AS employee_id, first_name, second_name,
       try(make_date(CASE WHEN y < 20 THEN y + 2000 WHEN y < 100 THEN y + 1900 ELSE y END, m, d))
           AS dob,
       count(*) AS n_records, min(employee_id) AS row_id
FROM fields
GROUP BY first_name, second_name, dob
