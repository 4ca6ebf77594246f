WITH
-- include: sensor_feeds
-- include: sensor_lines
, lags AS (
  SELECT beach, (epoch_us(broker_time::TIMESTAMP) - epoch_us(event_time)) / 1e6 AS lag
  FROM readings WHERE layout = 'B' AND timestamp_status = 'ok' AND beach_status = 'ok'
)
SELECT beach, count(*) AS readings, min(lag) AS min_lag_s, avg(lag) AS avg_lag_s, max(lag) AS max_lag_s
FROM lags GROUP BY beach
