WITH
-- include: sensor_feeds
-- include: sensor_lines
,
-- include: store_docs
, unseen AS (
  SELECT * FROM readings r
  WHERE layout = 'B'
    AND NOT (CASE WHEN r.timestamp_status = 'Error' THEN EXISTS (SELECT 1 FROM store_keys WHERE is_error)
                  ELSE epoch_us(r.event_time) // 1000 IN (SELECT ts_ms FROM store_keys WHERE ts_ms IS NOT NULL) END)
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY date_trunc('millisecond', event_time)
                               ORDER BY broker_time, "partition", "offset") AS rn
  FROM unseen
)
SELECT "partition", "offset", raw_data, event_time AS "timestamp", timestamp_status,
       beach, beach_status, water_temperature, water_temperature_status, turbidity, turbidity_status,
       battery_life, battery_life_status, measurement_id, measurement_id_status
FROM ranked WHERE rn = 1
