WITH
-- include: all_feeds
SELECT "topic", "value", count(*) AS copies,
       arg_min("partition", ("timestamp", "partition", "offset")) AS first_partition,
       arg_min("offset", ("timestamp", "partition", "offset")) AS first_offset
FROM all_feeds WHERE "value" IS NOT NULL
GROUP BY "topic", "value" HAVING count(*) > 1
