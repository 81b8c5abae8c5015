SELECT nullif(country, '') AS country, count(*) AS respondents
FROM employees
WHERE age < 40
GROUP BY ALL
