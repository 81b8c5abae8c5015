WITH weeks AS (
    SELECT user_id, date_trunc('week', ts)::DATE AS week_start,
           sum(try_cast(value::VARCHAR AS DECIMAL(38, 2))) AS usage_total
    FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL AND isfinite(value)
    GROUP BY ALL
), bills AS (
    SELECT *, (usage_total::DECIMAL(34, 2) * if(usage_total > 750, 0.15, 0.50))::DECIMAL(38, 4) AS cost
    FROM weeks
)
SELECT *, round(cost, 2)::DECIMAL(38, 2) AS cost_half_up,
       round(if(abs(cost) % 0.02 = 0.005, cost - sign(cost) * 0.005, cost), 2)::DECIMAL(38, 2)
           AS cost_half_even,
       floor(cost)::BIGINT AS cost_floor, ceil(cost)::BIGINT AS cost_ceiling
FROM bills
