WITH
-- include: sensor_feeds
-- include: sensor_lines
SELECT "partition", "offset",
       CASE WHEN timestamp_status = 'ok' THEN timestamp_text END AS "timestamp", timestamp_status,
       beach, beach_status, water_temperature, water_temperature_status, turbidity, turbidity_status,
       battery_life, battery_life_status, measurement_id, measurement_id_status
FROM readings WHERE layout = 'A'
