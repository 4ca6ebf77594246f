WITH
-- include: sensor_feeds
-- include: sensor_lines
,
-- include: alerts
SELECT * FROM alerts
