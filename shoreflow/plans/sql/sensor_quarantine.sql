WITH
-- include: sensor_feeds
-- include: sensor_lines
SELECT "partition", "offset", raw_data,
       list_filter([
         CASE WHEN timestamp_status <> 'ok' THEN 'timestamp:' || timestamp_status END,
         CASE WHEN beach_status <> 'ok' THEN 'beach:' || beach_status END,
         CASE WHEN water_temperature_status <> 'ok' THEN 'water_temperature:' || water_temperature_status END,
         CASE WHEN turbidity_status <> 'ok' THEN 'turbidity:' || turbidity_status END,
         CASE WHEN battery_life_status <> 'ok' THEN 'battery_life:' || battery_life_status END,
         CASE WHEN measurement_id_status <> 'ok' THEN 'measurement_id:' || measurement_id_status END],
         lambda x: x IS NOT NULL) AS reasons
FROM readings
WHERE layout = 'B' AND NOT (timestamp_status = 'ok' AND beach_status = 'ok' AND water_temperature_status = 'ok'
                            AND turbidity_status = 'ok' AND battery_life_status = 'ok' AND measurement_id_status = 'ok')
