WITH salaries AS (
    SELECT *, if(regexp_full_match(salary_text, ' *-?\$?,*([0-9],*){1,12}(\.[0-9]{1,4})? *'),
                 try_cast(regexp_replace(salary_text, '[$, ]', '', 'g') AS DECIMAL(16, 4)),
                 NULL) AS amount
    FROM employees
)
SELECT employee_id, concat_ws(', ', upper(second_name), trim(first_name, ' ')) AS listed_as,
       format('{:,}', round(amount)::BIGINT) AS salary,
       list_sort(list_distinct([nullif(lower(regexp_extract(e, '@([^@]+)', 1)), '') FOR e IN emails]))
           AS email_domains,
       list_sort([p.key FOR p IN map_entries(phones) IF p.value IS NOT NULL]) AS phone_kinds,
       if(address IS NULL, 'missing', 'known') AS address_status
FROM salaries
