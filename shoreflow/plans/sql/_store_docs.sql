store_typed AS (
  SELECT _id, coalesce(try(json_type(doc)) = 'OBJECT', false) AS parsed,
         CASE WHEN try(json_type(doc)) = 'OBJECT' THEN doc END AS doc
  FROM reading_store
),
iso_input AS (
  SELECT doc AS src, json_extract_string(doc, '$.TimeStamp."$date"') AS iso_text
  FROM store_typed WHERE parsed AND json_type(doc, '$.TimeStamp."$date"') = 'VARCHAR'
),
-- include: iso_text
, store_decoded AS (
  SELECT s._id, s.parsed,
    CASE WHEN NOT s.parsed THEN NULL
         WHEN json_type(s.doc, '$.TimeStamp."$date"') IN ('BIGINT', 'UBIGINT')
           THEN make_timestamp(TRY_CAST(json_extract_string(s.doc, '$.TimeStamp."$date"') AS BIGINT) * 1000)
         WHEN json_type(s.doc, '$.TimeStamp."$date"."$numberLong"') = 'VARCHAR'
              AND regexp_full_match(json_extract_string(s.doc, '$.TimeStamp."$date"."$numberLong"'), '[+-]?[0-9]+')
           THEN make_timestamp(TRY_CAST(json_extract_string(s.doc, '$.TimeStamp."$date"."$numberLong"') AS BIGINT) * 1000)
         ELSE i.iso_ts END AS ts,
    CASE WHEN s.parsed THEN coalesce(json_type(s.doc, '$.TimeStamp') = 'VARCHAR'
                                     AND json_extract_string(s.doc, '$.TimeStamp') = 'Error', false) END AS ts_error,
    CASE WHEN json_type(s.doc, '$.WaterTemperature') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
              OR json_extract_string(s.doc, '$.WaterTemperature') IN ('NaN', 'Infinity', '-Infinity')
         THEN TRY_CAST(json_extract_string(s.doc, '$.WaterTemperature') AS DOUBLE) END AS water_temperature,
    CASE WHEN json_type(s.doc, '$.Turbidity') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
              OR json_extract_string(s.doc, '$.Turbidity') IN ('NaN', 'Infinity', '-Infinity')
         THEN TRY_CAST(json_extract_string(s.doc, '$.Turbidity') AS DOUBLE) END AS turbidity,
    CASE WHEN json_type(s.doc, '$.BatteryLife') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
              OR json_extract_string(s.doc, '$.BatteryLife') IN ('NaN', 'Infinity', '-Infinity')
         THEN TRY_CAST(json_extract_string(s.doc, '$.BatteryLife') AS DOUBLE) END AS battery_life,
    CASE WHEN json_type(s.doc, '$.Beach') = 'VARCHAR' THEN json_extract_string(s.doc, '$.Beach') END AS beach,
    CASE WHEN json_type(s.doc, '$.MeasurementID') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract_string(s.doc, '$.MeasurementID') AS BIGINT) END AS measurement_id,
    CASE WHEN json_type(s.doc, '$.RawData') = 'VARCHAR' THEN json_extract_string(s.doc, '$.RawData') END AS raw_data
  FROM store_typed s LEFT JOIN (SELECT DISTINCT * FROM iso_parse) i ON i.src = s.doc
),
store_keys AS (
  SELECT _id, epoch_ms(ts) AS ts_ms, ts_error AS is_error FROM store_decoded WHERE ts IS NOT NULL OR ts_error
)
