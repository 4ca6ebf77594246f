WITH
-- include: sensor_feeds
-- include: sensor_lines
SELECT beach, date_trunc('hour', event_time) AS hour_start, count(*) AS readings,
       avg(water_temperature) AS avg_temperature, min(water_temperature) AS min_temperature,
       max(water_temperature) AS max_temperature
FROM readings
WHERE layout = 'B' AND timestamp_status = 'ok' AND beach_status = 'ok' AND water_temperature_status = 'ok'
  AND NOT isnan(water_temperature)
GROUP BY ALL
