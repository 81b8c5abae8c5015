SELECT description, md5(description) AS digest, length(description)::INT AS n_chars,
       array_to_string(list_reverse(regexp_extract_all(description, '(?s).')), '') AS reversed,
       lower(trim(description, ' ')) AS tidy,
       regexp_extract_all(description, 'BLACK|WHITE|RED|GREEN|BLUE')[1] AS first_colour,
       len(regexp_extract_all(description, 'BLACK|WHITE|RED|GREEN|BLUE'))::INT AS n_colours,
       regexp_replace(description, 'BLACK|WHITE|RED|GREEN|BLUE', 'COLOR', 'g') AS masked,
       instr(description, 'WHITE')::INT AS white_at,
       regexp_matches(description, 'BLACK|WHITE') AS is_black_or_white,
       translate(description, 'LET', '137') AS translated
FROM (SELECT DISTINCT description FROM invoice_lines WHERE description IS NOT NULL)
