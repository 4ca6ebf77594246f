WITH
-- include: clean_docs
, rows_ AS (SELECT DISTINCT * FROM clean_decoded WHERE ts IS NOT NULL AND beach IS NOT NULL)
SELECT beach, ts::DATE AS day, count(*) AS readings,
       avg(water_temperature) FILTER (WHERE isfinite(water_temperature)) AS avg_temperature,
       max(turbidity) FILTER (WHERE isfinite(turbidity)) AS max_turbidity,
       min(battery_life) FILTER (WHERE isfinite(battery_life)) AS min_battery
FROM rows_ GROUP BY ALL
