WITH
-- include: sensor_feeds
-- include: sensor_lines
,
-- include: unified
, rows_ AS (SELECT beach, event_time FROM unified WHERE beach IS NOT NULL AND event_time IS NOT NULL),
prev AS (SELECT *, lag(event_time) OVER (PARTITION BY beach ORDER BY event_time) AS previous FROM rows_),
flagged AS (
  SELECT *, sum(CASE WHEN previous IS NULL OR epoch_us(event_time) - epoch_us(previous) > 1800000000 THEN 1 ELSE 0 END)
              OVER (PARTITION BY beach ORDER BY event_time ROWS UNBOUNDED PRECEDING) AS session_no
  FROM prev
)
SELECT beach, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS readings
FROM flagged GROUP BY beach, session_no
