SELECT employee_id,
       CASE WHEN regexp_full_match(trim(salary_text, ' '), '-?\$?[0-9,]+(\.[0-9]{1,4})?')
             AND len(regexp_extract_all(split_part(salary_text, '.', 1), '[0-9]')) BETWEEN 1 AND 12
            THEN try_cast(regexp_replace(salary_text, '[$, ]', '', 'g') AS DECIMAL(16, 4))
       END AS salary,
       CASE WHEN unique_id IS NULL THEN 'Not Specified'
            WHEN regexp_full_match(replace(unique_id, '-', ''), '[0-9]{9,}')
            THEN right(replace(unique_id, '-', ''), 4)
            ELSE 'Invalid Unique Id' END AS id_last4
FROM employees
