WITH
-- include: sensor_feeds
-- include: sensor_lines
SELECT date_trunc('millisecond', event_time) AS ts, count(*) AS "rows", count(DISTINCT beach) AS beaches
FROM readings WHERE layout = 'B' AND beach IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT beach) > 1
