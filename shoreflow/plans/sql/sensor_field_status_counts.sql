WITH
-- include: sensor_feeds
-- include: sensor_lines
,
pairs AS (
  SELECT layout, 'timestamp' AS field, timestamp_status AS status FROM readings
  UNION ALL SELECT layout, 'beach', beach_status FROM readings
  UNION ALL SELECT layout, 'water_temperature', water_temperature_status FROM readings
  UNION ALL SELECT layout, 'turbidity', turbidity_status FROM readings
  UNION ALL SELECT layout, 'battery_life', battery_life_status FROM readings
  UNION ALL SELECT layout, 'measurement_id', measurement_id_status FROM readings
)
SELECT layout, field, status, count(*) AS n FROM pairs GROUP BY ALL
