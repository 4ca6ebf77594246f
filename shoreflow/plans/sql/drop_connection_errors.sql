WITH
-- include: sensor_feeds
-- include: sensor_lines
SELECT "topic", "partition", "offset", text FROM sensor_lines
