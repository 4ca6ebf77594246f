WITH
-- include: sensor_feeds
-- include: sensor_lines
,
-- include: unified
, temperatures AS (
  SELECT layout, "partition", "offset", beach, event_time, water_temperature FROM unified_valid
  WHERE beach IS NOT NULL AND event_time IS NOT NULL AND NOT isnan(water_temperature)
),
matches AS (
  SELECT b."partition", b."offset", b.beach, b.event_time, a."partition" AS matched_partition, a."offset" AS matched_offset,
         (epoch_us(b.event_time) - epoch_us(a.event_time)) / 1e6 AS lag_s,
         b.water_temperature - a.water_temperature AS temperature_difference,
         row_number() OVER (PARTITION BY b.row_id
                            ORDER BY a.event_time DESC NULLS LAST, a."partition" DESC, a."offset" DESC) AS place
  FROM (SELECT *, row_number() OVER () AS row_id FROM temperatures WHERE layout = 'B') b
  LEFT JOIN (SELECT * FROM temperatures WHERE layout = 'A') a
    ON a.beach = b.beach AND a.event_time <= b.event_time AND a.event_time >= b.event_time - INTERVAL 1 HOUR
)
SELECT * EXCLUDE (place) FROM matches WHERE place = 1
