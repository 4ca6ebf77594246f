WITH
-- include: sensor_feeds
-- include: sensor_lines
, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY beach
                               ORDER BY event_time DESC, broker_time DESC, "partition" DESC, "offset" DESC) AS rn
  FROM readings WHERE layout = 'B' AND timestamp_status = 'ok' AND beach_status = 'ok'
)
SELECT beach, event_time, water_temperature, turbidity, battery_life, "partition", "offset"
FROM ranked WHERE rn = 1
