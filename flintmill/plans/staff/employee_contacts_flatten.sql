WITH contacts AS (
    SELECT employee_id, 'email' AS channel, (generate_subscripts(emails, 1) - 1)::VARCHAR AS slot,
           unnest(emails) AS contact
    FROM employees
    UNION ALL
    SELECT employee_id, 'phone', unnest(map_keys(phones)), unnest(map_values(phones)) FROM employees
), split AS (
    SELECT *, if(channel = 'phone' AND regexp_full_match(contact, '\+\d+ \d+ \d+ \d+'),
                 string_split(contact[2:], ' '), NULL) AS runs
    FROM contacts
)
SELECT employee_id, coalesce(channel, 'none') AS channel, coalesce(slot, '') AS slot, contact,
       runs[1] AS country_code, runs[2] AS area_code, runs[4] AS line_number,
       address.street AS address_street, address.city AS address_city,
       address.state_name AS address_state_name, address.postal_code AS address_postal_code
FROM employees LEFT JOIN split USING (employee_id)
