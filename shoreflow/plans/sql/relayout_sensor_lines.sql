WITH
-- include: sensor_feeds
-- include: sensor_lines
SELECT "partition", "offset",
       strftime(event_time, '%Y-%m-%dT%H:%M:%S.%f') || ' ' || beach || ' '
       || round_even(water_temperature::VARCHAR::DECIMAL(38, 10), 2)::DECIMAL(38, 2)::VARCHAR || ' '
       || round_even(turbidity::VARCHAR::DECIMAL(38, 10), 2)::DECIMAL(38, 2)::VARCHAR || ' '
       || round_even(battery_life::VARCHAR::DECIMAL(38, 10), 2)::DECIMAL(38, 2)::VARCHAR || ' '
       || measurement_id::VARCHAR AS line
FROM readings
WHERE layout = 'B' AND timestamp_status = 'ok' AND beach_status = 'ok' AND water_temperature_status = 'ok'
  AND turbidity_status = 'ok' AND battery_life_status = 'ok' AND measurement_id_status = 'ok'
  AND isfinite(water_temperature) AND isfinite(turbidity) AND isfinite(battery_life)
