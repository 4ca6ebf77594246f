WITH
-- include: sensor_feeds
-- include: sensor_lines
, counting AS (
  SELECT beach, event_time AS ts,
         CASE WHEN 'Sensor Malfunctions' IN (water_temperature_status, turbidity_status) THEN 'Sensor Malfunctions'
              WHEN 'Error' IN (water_temperature_status, turbidity_status, battery_life_status) THEN 'Error' ELSE 'ok' END AS status
  FROM readings WHERE layout = 'B' AND timestamp_status = 'ok' AND beach_status = 'ok'
  QUALIFY row_number() OVER (PARTITION BY beach, event_time ORDER BY broker_time DESC, "partition" DESC, "offset" DESC) = 1
),
changes AS (
  SELECT *, lag(status) OVER (PARTITION BY beach ORDER BY ts) IS DISTINCT FROM status AS changed FROM counting
),
numbered AS (
  SELECT *, count(*) FILTER (changed) OVER (PARTITION BY beach ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS period FROM changes
),
periods AS (
  SELECT beach, min(ts) AS valid_from, any_value(status) AS status, count(*) AS readings FROM numbered GROUP BY beach, period
)
SELECT beach, valid_from, lead(valid_from) OVER (PARTITION BY beach ORDER BY valid_from) AS valid_to, status, readings FROM periods
