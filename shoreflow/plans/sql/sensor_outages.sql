WITH
-- include: sensor_feeds
-- include: sensor_lines
,
-- include: unified
, times AS (SELECT DISTINCT beach, event_time FROM unified WHERE beach IS NOT NULL AND event_time IS NOT NULL),
prev AS (SELECT *, lag(event_time) OVER (PARTITION BY beach ORDER BY event_time) AS previous FROM times)
SELECT beach, previous AS gap_start, event_time AS gap_end, (epoch_us(event_time) - epoch_us(previous)) / 1e6 AS gap_s
FROM prev WHERE (epoch_us(event_time) - epoch_us(previous)) / 1e6 > 3600
