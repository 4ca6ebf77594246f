WITH
-- include: all_feeds
, offsets AS (SELECT DISTINCT "topic", "partition", "offset" FROM all_feeds),
prev AS (
  SELECT *, lag("offset") OVER (PARTITION BY "topic", "partition" ORDER BY "offset") AS previous FROM offsets
)
SELECT "topic", "partition", previous + 1 AS gap_start, "offset" - 1 AS gap_end, "offset" - previous - 1 AS missing
FROM prev WHERE "offset" - previous > 1
