WITH
-- include: all_feeds
SELECT "key", "value", "topic", "partition", "offset", "timestamp", "timestampType",
       ("timestamp" AT TIME ZONE 'UTC')::DATE AS broker_date
FROM all_feeds
