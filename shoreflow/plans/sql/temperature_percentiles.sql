WITH
-- include: sensor_feeds
-- include: sensor_lines
, temperatures AS (
  SELECT layout, "partition", "offset", water_temperature FROM readings WHERE water_temperature IS NOT NULL AND NOT isnan(water_temperature)
)
SELECT *, 100 * (rank() OVER (ORDER BY water_temperature + 0.0) - 1 + count(*) OVER (PARTITION BY water_temperature + 0.0) / 2)
          / count(*) OVER () AS percentile
FROM temperatures
