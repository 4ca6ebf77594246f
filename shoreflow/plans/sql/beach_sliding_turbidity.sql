WITH
-- include: sensor_feeds
-- include: sensor_lines
, ok AS (
  SELECT beach, event_time, turbidity FROM readings
  WHERE layout = 'B' AND timestamp_status = 'ok' AND beach_status = 'ok' AND turbidity_status = 'ok'
    AND isfinite(turbidity)
),
windows AS (
  SELECT beach, turbidity,
         make_timestamp((epoch_us(event_time) // 900000000 - k) * 900000000) AS window_start
  FROM ok, range(0, 4) AS r(k)
)
SELECT beach, window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS readings,
       avg(turbidity) AS avg_turbidity
FROM windows GROUP BY ALL
