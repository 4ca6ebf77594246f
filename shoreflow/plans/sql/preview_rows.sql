WITH
-- include: sensor_feeds
-- include: sensor_lines
, ranked AS (
  SELECT *, row_number() OVER (ORDER BY broker_time, "partition", "offset") AS rank FROM readings WHERE layout = 'A'
)
SELECT rank::INT AS rank, "partition", "offset",
       CASE WHEN timestamp_status = 'ok' THEN timestamp_text END AS "timestamp", timestamp_status,
       beach, beach_status, water_temperature, water_temperature_status, turbidity, turbidity_status,
       battery_life, battery_life_status, measurement_id, measurement_id_status
FROM ranked WHERE rank <= 20
