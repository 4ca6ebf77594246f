WITH
-- include: clean_docs
, sensor_source AS (
  SELECT 'RawSensorData' AS "topic", "partition", "offset", broker_time, raw_data AS text
  FROM (SELECT DISTINCT * FROM clean_decoded) WHERE parsed AND raw_data IS NOT NULL
),
-- include: sensor_lines
, doc_fields AS (
  SELECT c."partition", c."offset",
         CASE WHEN json_type(c.text, '$.TimeStamp') = 'VARCHAR' THEN json_extract_string(c.text, '$.TimeStamp') END AS m_ts,
         epoch_ms(d.ts) AS v_ts,
         CASE WHEN json_type(c.text, '$.WaterTemperature') = 'VARCHAR' THEN json_extract_string(c.text, '$.WaterTemperature') END AS m_temp,
         d.water_temperature AS v_temp,
         CASE WHEN json_type(c.text, '$.Turbidity') = 'VARCHAR' THEN json_extract_string(c.text, '$.Turbidity') END AS m_turb,
         d.turbidity AS v_turb,
         CASE WHEN json_type(c.text, '$.BatteryLife') = 'VARCHAR' THEN json_extract_string(c.text, '$.BatteryLife') END AS m_batt,
         d.battery_life AS v_batt,
         CASE WHEN json_type(c.text, '$.Beach') = 'VARCHAR' THEN json_extract_string(c.text, '$.Beach') END AS m_beach,
         d.beach AS v_beach,
         CASE WHEN json_type(c.text, '$.MeasurementID') = 'VARCHAR' THEN json_extract_string(c.text, '$.MeasurementID') END AS m_id,
         d.measurement_id AS v_id
  FROM clean_typed c JOIN (SELECT DISTINCT * FROM clean_decoded) d USING ("partition", "offset")
  WHERE c.parsed
),
compared AS (
  SELECT f."partition", f."offset",
    coalesce((m_ts IN ('Error', 'Sensor Malfunctions') AND timestamp_status <> 'ok' AND m_ts = timestamp_status)
             OR (v_ts IS NOT NULL AND timestamp_status = 'ok' AND v_ts = epoch_us(event_time) // 1000), false) AS ok_ts,
    coalesce((m_temp IN ('Error', 'Sensor Malfunctions') AND water_temperature_status <> 'ok' AND m_temp = water_temperature_status)
             OR (v_temp IS NOT NULL AND water_temperature_status = 'ok' AND (v_temp = water_temperature OR (isnan(v_temp) AND isnan(water_temperature)))), false) AS ok_temp,
    coalesce((m_turb IN ('Error', 'Sensor Malfunctions') AND turbidity_status <> 'ok' AND m_turb = turbidity_status)
             OR (v_turb IS NOT NULL AND turbidity_status = 'ok' AND (v_turb = turbidity OR (isnan(v_turb) AND isnan(turbidity)))), false) AS ok_turb,
    coalesce((m_batt IN ('Error', 'Sensor Malfunctions') AND battery_life_status <> 'ok' AND m_batt = battery_life_status)
             OR (v_batt IS NOT NULL AND battery_life_status = 'ok' AND (v_batt = battery_life OR (isnan(v_batt) AND isnan(battery_life)))), false) AS ok_batt,
    coalesce((m_beach IN ('Error', 'Sensor Malfunctions') AND beach_status <> 'ok' AND m_beach = beach_status)
             OR (v_beach IS NOT NULL AND beach_status = 'ok' AND v_beach = r.beach), false) AS ok_beach,
    coalesce((m_id IN ('Error', 'Sensor Malfunctions') AND measurement_id_status <> 'ok' AND m_id = measurement_id_status)
             OR (v_id IS NOT NULL AND measurement_id_status = 'ok' AND v_id = measurement_id), false) AS ok_id
  FROM doc_fields f JOIN readings r USING ("partition", "offset")
)
SELECT "partition", "offset",
       list_filter([CASE WHEN NOT ok_ts THEN 'timestamp' END, CASE WHEN NOT ok_temp THEN 'water_temperature' END,
                    CASE WHEN NOT ok_turb THEN 'turbidity' END, CASE WHEN NOT ok_batt THEN 'battery_life' END,
                    CASE WHEN NOT ok_beach THEN 'beach' END, CASE WHEN NOT ok_id THEN 'measurement_id' END],
                   lambda x: x IS NOT NULL) AS fields
FROM compared
WHERE NOT (ok_ts AND ok_temp AND ok_turb AND ok_batt AND ok_beach AND ok_id)
