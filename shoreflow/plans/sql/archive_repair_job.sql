WITH topic AS (SELECT DISTINCT ON ("topic", "partition", "offset") * FROM order_feed),
compared AS (
  SELECT "topic", "partition", "offset", count(a.there) AS archived, count(f.there) AS sent,
         count(*) FILTER (a."key" IS DISTINCT FROM f."key" OR a."value" IS DISTINCT FROM f."value"
                          OR a."timestamp" IS DISTINCT FROM f."timestamp" OR a."timestampType" IS DISTINCT FROM f."timestampType") AS different
  FROM (SELECT *, 1 AS there FROM topic) f FULL JOIN (SELECT *, 1 AS there FROM order_archive) a USING ("topic", "partition", "offset")
  GROUP BY ALL
)
SELECT "topic", "partition", "offset",
       CASE WHEN archived = 0 THEN 'lost' WHEN sent = 0 THEN 'added' WHEN different > 0 THEN 'altered' ELSE 'repeated' END AS finding, archived
FROM compared WHERE archived = 0 OR sent = 0 OR different > 0 OR archived > 1
