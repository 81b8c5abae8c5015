WITH escaped AS (
    SELECT invoice_no, description,
           [replace(replace(replace(replace(
                regexp_replace(text, '[\x00-\x08\x0B\x0C\x0E-\x1F]', '', 'g'),
                '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;')
            FOR text IN [invoice_no, description]] AS safe
    FROM invoice_lines WHERE description IS NOT NULL
)
SELECT invoice_no, count(*) AS n_items,
       '<invoice id="' || any_value(safe[1]) || '">'
           || string_agg('<item>' || safe[2] || '</item>', '' ORDER BY description)
           || '</invoice>' AS xml
FROM escaped
GROUP BY invoice_no
