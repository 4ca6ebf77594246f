fault_rows AS (
  SELECT "partition", "offset", beach, broker_time,
         water_temperature_status = 'Sensor Malfunctions' OR turbidity_status = 'Sensor Malfunctions' AS faulty
  FROM readings WHERE layout = 'B' AND beach_status = 'ok'
),
fault_groups AS (
  SELECT *, count(*) FILTER (NOT faulty) OVER (PARTITION BY beach ORDER BY broker_time, "partition", "offset"
                                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - (NOT faulty)::INT AS good_before
  FROM fault_rows
),
alerts AS (
  SELECT (min({'t': broker_time, 'p': "partition", 'o': "offset"}) FILTER (faulty)).p AS "partition",
         (min({'t': broker_time, 'p': "partition", 'o': "offset"}) FILTER (faulty)).o AS "offset", beach,
         min(broker_time) FILTER (faulty) AS opened_at, min(broker_time) FILTER (NOT faulty) AS closed_at,
         count(*) FILTER (faulty) AS faulty_readings
  FROM fault_groups GROUP BY beach, good_before HAVING count(*) FILTER (faulty) > 0
)
