WITH titles AS (
    SELECT array_to_string(
               [upper(word[1]) || lower(word[2:]) FOR word IN string_split(description, ' ')], ' '
           ) AS title,
           count(*) AS n_lines, min(invoice_date)::DATE AS began, max(invoice_date)::DATE AS ended
    FROM invoice_lines
    WHERE description IS NOT NULL AND invoice_date IS NOT NULL
    GROUP BY ALL
)
SELECT title, n_lines, began AS first_day, ended AS last_day,
       (date_diff('month', began, ended)
        + if(began = last_day(began) AND ended = last_day(ended), 0, (day(ended) - day(began)) / 31)
       )::DECIMAL(9, 2) AS months_on_sale,
       (date_diff('month', ended, latest)
        + if(ended = last_day(ended) AND latest = last_day(latest), 0, (day(latest) - day(ended)) / 31)
       )::DECIMAL(9, 2) AS months_idle
FROM (SELECT *, max(ended) OVER () AS latest FROM titles)
