WITH
-- include: all_feeds
, spans AS (SELECT "topic", sum(span) AS offset_span FROM (
    SELECT "topic", max("offset") - min("offset") + 1 AS span FROM all_feeds GROUP BY "topic", "partition") GROUP BY "topic")
SELECT "topic", count(*) AS messages, count(*) FILTER (WHERE "value" IS NULL) AS null_values,
       count(*) FILTER (WHERE "value" IS NOT NULL AND try(decode("value")) IS NULL) AS invalid_utf8,
       count(*) FILTER (WHERE "value" = 'Error in Connection'::BLOB) AS sentinels,
       count(DISTINCT "partition") AS partitions, min("timestamp") AS first_broker_time,
       max("timestamp") AS last_broker_time, any_value(spans.offset_span)::BIGINT AS offset_span
FROM all_feeds JOIN spans USING ("topic") GROUP BY "topic"
