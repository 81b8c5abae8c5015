SELECT event_id, strftime(ts, '%Y%m%d')::INT AS date_id, dayname(ts) AS day_name,
       week(ts)::INT AS iso_week, dayofyear(ts)::INT AS day_of_year,
       date_trunc('hour', ts) AS hour_start, date_trunc('week', ts)::DATE AS week_start,
       last_day(ts) AS month_end, (ts + INTERVAL 3 MONTH)::DATE AS plus_three_months,
       floor(epoch(ts))::BIGINT AS epoch_seconds,
       ((SELECT max(ts)::DATE FROM events) - ts::DATE)::INT AS age_days
FROM events
