SELECT "topic", date_trunc('hour', "timestamp") AS "hour", count(*) AS messages,
       count(*) FILTER (WHERE "value" = 'Error in Connection'::BLOB) AS sentinels,
       count(*) FILTER (WHERE "value" = 'Error in Connection'::BLOB) / count(*) AS sentinel_share
FROM (SELECT * FROM sensor_feed_a UNION ALL SELECT * FROM sensor_feed_b)
GROUP BY ALL
