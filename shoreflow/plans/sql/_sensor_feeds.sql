sensor_source AS (
  SELECT "topic", "partition", "offset", "timestamp" AS broker_time,
         coalesce(try(decode("value")), replace(decode("value", 'replace'), '?', '�')) AS text
  FROM (SELECT * FROM sensor_feed_a UNION ALL SELECT * FROM sensor_feed_b)
  WHERE "value" IS NOT NULL AND "value" <> 'Error in Connection'::BLOB
),
