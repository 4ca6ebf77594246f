SELECT "partition", "offset", "timestamp" AS broker_time,
       coalesce(try(decode("value")), replace(decode("value", 'replace'), '?', '�')) AS text,
       CASE WHEN "value" IS NULL THEN NULL ELSE try(decode("value")) IS NOT NULL END AS valid_utf8
FROM sensor_feed_a
