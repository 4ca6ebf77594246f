WITH
-- include: sensor_feeds
-- include: sensor_lines
,
-- include: unified
SELECT layout, "partition", "offset", event_time, beach, water_temperature, turbidity, battery_life,
       measurement_id, valid
FROM unified_valid
