WITH
-- include: sensor_feeds
-- include: sensor_lines
, ok AS (SELECT "partition", "offset", event_time FROM readings WHERE layout = 'B' AND timestamp_status = 'ok'),
scanned AS (
  SELECT *, max(event_time) OVER (PARTITION BY "partition" ORDER BY "offset"
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_prior_time
  FROM ok
)
SELECT "partition", "offset", event_time, max_prior_time,
       (epoch_us(max_prior_time) - epoch_us(event_time)) / 1e6 AS behind_s
FROM scanned WHERE event_time < max_prior_time
