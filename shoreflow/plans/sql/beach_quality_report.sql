WITH
-- include: sensor_feeds
-- include: sensor_lines
,
-- include: unified
SELECT beach, count(*) AS readings, count(*) FILTER (WHERE valid) AS valid,
       count(*) FILTER (WHERE water_temperature_status = 'Sensor Malfunctions') AS temperature_malfunctions,
       count(*) FILTER (WHERE turbidity_status = 'Sensor Malfunctions') AS turbidity_malfunctions,
       count(*) FILTER (WHERE 'Error' IN (timestamp_status, beach_status, water_temperature_status,
                                          turbidity_status, battery_life_status, measurement_id_status)) AS error_rows,
       count(*) FILTER (WHERE valid) / count(*) AS valid_share
FROM unified_valid GROUP BY beach
