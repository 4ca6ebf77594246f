clean_messages AS (
  SELECT "partition", "offset", "timestamp" AS broker_time,
         coalesce(try(decode("value")), replace(decode("value", 'replace'), '?', '�')) AS text
  FROM clean_sensor_feed WHERE "value" IS NOT NULL
),
clean_typed AS (
  SELECT "partition", "offset", broker_time, coalesce(try(json_type(text)) = 'OBJECT', false) AS parsed,
         CASE WHEN try(json_type(text)) = 'OBJECT' THEN text END AS text
  FROM clean_messages
),
iso_input AS (
  SELECT text AS src, json_extract_string(text, '$.TimeStamp."$date"') AS iso_text
  FROM clean_typed WHERE parsed AND json_type(text, '$.TimeStamp."$date"') = 'VARCHAR'
),
-- include: iso_text
, clean_decoded AS (
  SELECT c."partition", c."offset", c.broker_time, c.parsed,
    CASE WHEN NOT c.parsed THEN NULL
         WHEN json_type(c.text, '$.TimeStamp."$date"') IN ('BIGINT', 'UBIGINT')
           THEN make_timestamp(TRY_CAST(json_extract_string(c.text, '$.TimeStamp."$date"') AS BIGINT) * 1000)
         ELSE i.iso_ts END AS ts,
    CASE WHEN json_type(c.text, '$.WaterTemperature') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
              OR json_extract_string(c.text, '$.WaterTemperature') IN ('NaN', 'Infinity', '-Infinity')
         THEN TRY_CAST(json_extract_string(c.text, '$.WaterTemperature') AS DOUBLE) END AS water_temperature,
    CASE WHEN json_type(c.text, '$.Turbidity') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
              OR json_extract_string(c.text, '$.Turbidity') IN ('NaN', 'Infinity', '-Infinity')
         THEN TRY_CAST(json_extract_string(c.text, '$.Turbidity') AS DOUBLE) END AS turbidity,
    CASE WHEN json_type(c.text, '$.BatteryLife') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
              OR json_extract_string(c.text, '$.BatteryLife') IN ('NaN', 'Infinity', '-Infinity')
         THEN TRY_CAST(json_extract_string(c.text, '$.BatteryLife') AS DOUBLE) END AS battery_life,
    CASE WHEN json_type(c.text, '$.Beach') = 'VARCHAR' THEN json_extract_string(c.text, '$.Beach') END AS beach,
    CASE WHEN json_type(c.text, '$.MeasurementID') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract_string(c.text, '$.MeasurementID') AS BIGINT) END AS measurement_id,
    CASE WHEN json_type(c.text, '$.RawData') = 'VARCHAR' THEN json_extract_string(c.text, '$.RawData') END AS raw_data
  FROM clean_typed c LEFT JOIN iso_parse i ON i.src = c.text
)
