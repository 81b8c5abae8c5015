WITH pieces AS (
    SELECT employee_id,
           unnest(regexp_extract(trim(hired_text, ' '),
                                 '^(.*?)(?: ((?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d)?))?$',
                                 ['day', 'clock']))
    FROM employees
), days AS (
    SELECT employee_id, clock, CASE
        WHEN day ~ '^\d{4}-\d\d?-\d\d?$' THEN try_strptime(day, '%Y-%m-%d')
        WHEN day ~ '^\d\d?-\d\d?-\d{4}$' THEN try_strptime(day, '%m-%d-%Y')
        WHEN day ~ '^\d\d?/\d\d?/\d\d$' THEN try_strptime(day[:-3] || '20' || day[-2:], '%m/%d/%Y')
        WHEN day ~ '^[A-Za-z]+ \d\d?, \d{4}$' THEN try_strptime(day, '%B %d, %Y')
        WHEN day ~ '^[A-Za-z]{3} \d\d? \d{4}$' THEN try_strptime(day, '%b %d %Y')
        WHEN day ~ '^\d\d? [A-Za-z]{3}, \d{4}$' THEN try_strptime(day, '%d %b, %Y')
    END AS midnight
    FROM pieces
)
SELECT employee_id,
       if(year(midnight) > 0, midnight::DATE + coalesce(nullif(clock, ''), '00:00')::TIME, NULL)
           AS hired_at
FROM days
