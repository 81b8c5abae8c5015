WITH addresses AS (
    SELECT line_id, try_cast(string_split(
        regexp_extract(raw_line, '^(\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3})(?: |$)', 1), '.'
    ) AS BIGINT[]) AS o
    FROM topic_lines WHERE topic = 'access'
), requests AS (
    SELECT line_id,
           if(list_max(o) <= 255, ((o[1] * 256 + o[2]) * 256 + o[3]) * 256 + o[4], NULL) AS ip_number
    FROM addresses
)
SELECT line_id, ip_number, ip_start, ip_end, loc
FROM requests LEFT JOIN (SELECT DISTINCT * FROM ip_ranges) ON ip_number BETWEEN ip_start AND ip_end
