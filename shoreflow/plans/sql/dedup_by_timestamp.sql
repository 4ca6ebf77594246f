WITH
-- include: sensor_feeds
-- include: sensor_lines
, b AS (SELECT *, date_trunc('millisecond', event_time) AS k FROM readings WHERE layout = 'B'),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY k ORDER BY broker_time, "partition", "offset") AS rn FROM b
)
SELECT "partition", "offset", raw_data, event_time AS "timestamp", timestamp_status,
       beach, beach_status, water_temperature, water_temperature_status, turbidity, turbidity_status,
       battery_life, battery_life_status, measurement_id, measurement_id_status
FROM ranked WHERE rn = 1
