WITH
-- include: sensor_feeds
-- include: sensor_lines
SELECT measurement_id, count(*) AS readings, count(DISTINCT beach) AS beaches
FROM readings WHERE measurement_id_status = 'ok'
GROUP BY measurement_id HAVING count(*) > 1
