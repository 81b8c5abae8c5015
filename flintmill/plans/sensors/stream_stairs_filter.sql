SELECT reading_id, activity, device_model, arrival_time, creation_time
FROM activity_readings
WHERE activity LIKE '%stairs%'
