all_feeds AS (
  SELECT * FROM sensor_feed_a UNION ALL SELECT * FROM sensor_feed_b UNION ALL SELECT * FROM clean_sensor_feed
  UNION ALL SELECT * FROM order_feed UNION ALL SELECT * FROM word_feed
)
