WITH
-- include: sensor_feeds
-- include: sensor_lines
,
-- include: unified
, counting AS (
  SELECT * FROM unified_valid
  WHERE beach IS NOT NULL AND event_time IS NOT NULL AND broker_time >= event_time AND broker_time <= event_time + INTERVAL 24 HOUR
)
SELECT a."partition", a."offset", a.beach, a.event_time FROM counting a
WHERE a.layout = 'A'
  AND a.event_time + INTERVAL 1450 MINUTE < (SELECT max(event_time) FROM counting WHERE layout = 'A')
  AND a.event_time + INTERVAL 1450 MINUTE < (SELECT max(event_time) FROM counting WHERE layout = 'B')
  AND NOT EXISTS (SELECT 1 FROM counting b WHERE b.layout = 'B' AND b.beach = a.beach
                    AND b.event_time BETWEEN a.event_time - INTERVAL 10 MINUTE AND a.event_time + INTERVAL 10 MINUTE)
