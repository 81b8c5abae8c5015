WITH records AS (
    SELECT employee_id,
           translate(lpad(employee_id::VARCHAR, 20, '0') || rpad(coalesce(first_name, ''), 10, '-')
                     || rpad(coalesce(second_name, ''), 10, '-')
                     || lpad(coalesce(salary_text, ''), 10, '0')
                     || rpad(coalesce(country, ''), 15, '-')
                     || rpad(coalesce(phones['home'], ''), 17, '-')
                     || rpad(coalesce(unique_id, ''), 11, '-'), chr(13) || chr(10), '  ') AS record
    FROM employees
)
SELECT *, rtrim(substr(record, 21, 10), '-') AS first_name_read,
       rtrim(substr(record, 51, 15), '-') AS country_read
FROM records
