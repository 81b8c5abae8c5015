WITH addresses AS (
    SELECT line_id, try_cast(string_split(
        regexp_extract(raw_line, '^(\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3})(?: |$)', 1), '.'
    ) AS BIGINT[]) AS o
    FROM topic_lines WHERE topic = 'access'
), requests AS (
    SELECT line_id,
           if(list_max(o) <= 255, ((o[1] * 256 + o[2]) * 256 + o[3]) * 256 + o[4], NULL) AS ip_number
    FROM addresses
), starts AS (
    FROM ip_ranges
    QUALIFY row_number() OVER (PARTITION BY ip_start ORDER BY ip_end, loc NULLS LAST) = 1
)
SELECT line_id, ip_number, ip_start, loc, ip_number <= ip_end AS is_inside
FROM requests ASOF LEFT JOIN starts ON ip_number >= ip_start
