sensor_lines AS (
  SELECT "topic", "partition", "offset", broker_time, text FROM sensor_source
),
sensor_tokens AS (
  SELECT *, regexp_extract_all(text, '[^\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+') AS tok
  FROM sensor_lines
),
sensor_fields AS (
  SELECT "topic", "partition", "offset", broker_time, text,
         CASE WHEN "topic" = 'RawData' THEN 'A' ELSE 'B' END AS layout,
         tok[1] AS t_timestamp,
         CASE WHEN "topic" = 'RawData' THEN tok[2] ELSE tok[5] END AS t_beach,
         CASE WHEN "topic" = 'RawData' THEN replace(tok[3], 'Beach', '') ELSE tok[2] END AS t_temp,
         CASE WHEN "topic" = 'RawData' THEN tok[4] ELSE tok[3] END AS t_turb,
         CASE WHEN "topic" = 'RawData' THEN tok[5] ELSE tok[4] END AS t_batt,
         CASE WHEN "topic" = 'RawData' THEN tok[6] ELSE replace(tok[6], 'Beach', '') END AS t_id
  FROM sensor_tokens
),
sensor_parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(t_timestamp, '(\d{4})(?:-(\d{2})(?:-(\d{2})(?:T([01]\d|2[0-3])(?::([0-5]\d)(?::([0-5]\d)(?:\.(\d+))?)?)?(Z|[+-]\d{2}(?::?\d{2})?)?)?)?)?')
              AND substr(t_timestamp, 1, 4)::INT >= 1 THEN
      try_strptime(
        substr(t_timestamp, 1, 4) || '-' || coalesce(nullif(iso.mo, ''), '01') || '-' || coalesce(nullif(iso.d, ''), '01')
        || ' ' || coalesce(nullif(iso.h, ''), '00') || ':' || coalesce(nullif(iso.mi, ''), '00') || ':'
        || coalesce(nullif(iso.s, ''), '00') || '.' || rpad(left(iso.f, 6), 6, '0'),
        '%Y-%m-%d %H:%M:%S.%f')
      - to_minutes(CASE WHEN iso.z IN ('', 'Z') THEN 0
                        ELSE (CASE WHEN iso.z LIKE '-%' THEN -1 ELSE 1 END)
                             * (substr(iso.z, 2, 2)::INT * 60
                                + coalesce(nullif(regexp_extract(iso.z, '^[+-]\d{2}:?(\d{2})?$', 1), '')::INT, 0)) END)
    END AS p_iso,
    CASE WHEN regexp_full_match(t_temp, '[+-]?(?:(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:inf|infinity|nan))')
         THEN CASE WHEN lower(ltrim(t_temp, '+-')) = 'nan' THEN 'NaN'::DOUBLE
                   WHEN lower(ltrim(t_temp, '+-')) IN ('inf', 'infinity')
                     THEN CASE WHEN t_temp LIKE '-%' THEN '-Infinity'::DOUBLE ELSE 'Infinity'::DOUBLE END
                   ELSE TRY_CAST(t_temp AS DOUBLE) END END AS p_temp,
    CASE WHEN regexp_full_match(t_turb, '[+-]?(?:(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:inf|infinity|nan))')
         THEN CASE WHEN lower(ltrim(t_turb, '+-')) = 'nan' THEN 'NaN'::DOUBLE
                   WHEN lower(ltrim(t_turb, '+-')) IN ('inf', 'infinity')
                     THEN CASE WHEN t_turb LIKE '-%' THEN '-Infinity'::DOUBLE ELSE 'Infinity'::DOUBLE END
                   ELSE TRY_CAST(t_turb AS DOUBLE) END END AS p_turb,
    CASE WHEN regexp_full_match(t_batt, '[+-]?(?:(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:inf|infinity|nan))')
         THEN CASE WHEN lower(ltrim(t_batt, '+-')) = 'nan' THEN 'NaN'::DOUBLE
                   WHEN lower(ltrim(t_batt, '+-')) IN ('inf', 'infinity')
                     THEN CASE WHEN t_batt LIKE '-%' THEN '-Infinity'::DOUBLE ELSE 'Infinity'::DOUBLE END
                   ELSE TRY_CAST(t_batt AS DOUBLE) END END AS p_batt,
    CASE WHEN regexp_full_match(t_id, '[+-]?[0-9]+') THEN TRY_CAST(t_id AS BIGINT) END AS p_id
  FROM (SELECT *, regexp_extract(t_timestamp,
          '^\d{4}(?:-(\d{2})(?:-(\d{2})(?:T([01]\d|2[0-3])(?::([0-5]\d)(?::([0-5]\d)(?:\.(\d+))?)?)?(Z|[+-]\d{2}(?::?\d{2})?)?)?)?)?$',
          ['mo', 'd', 'h', 'mi', 's', 'f', 'z']) AS iso
        FROM sensor_fields)
),
sensor_status AS (
  SELECT *,
    CASE WHEN layout = 'A' THEN (CASE WHEN t_timestamp IS NULL THEN 'Error' ELSE 'ok' END)
         ELSE (CASE WHEN p_iso IS NULL THEN 'Error' ELSE 'ok' END) END AS timestamp_status,
    CASE WHEN t_beach IS NULL THEN 'Error' ELSE 'ok' END AS beach_status,
    CASE WHEN p_temp IS NULL THEN 'Error'
         WHEN NOT isnan(p_temp) AND (p_temp < -10 OR p_temp > 99) THEN 'Sensor Malfunctions' ELSE 'ok' END
      AS water_temperature_status,
    CASE WHEN p_turb IS NULL THEN 'Error'
         WHEN NOT isnan(p_turb) AND p_turb > 5000 THEN 'Sensor Malfunctions' ELSE 'ok' END AS turbidity_status,
    CASE WHEN p_batt IS NULL THEN 'Error' ELSE 'ok' END AS battery_life_status,
    CASE WHEN p_id IS NULL THEN 'Error' ELSE 'ok' END AS measurement_id_status
  FROM sensor_parsed
),
readings AS (
  SELECT layout, "partition", "offset", broker_time, text AS raw_data,
    t_timestamp AS timestamp_text, p_iso AS event_time, timestamp_status,
    CASE WHEN beach_status = 'ok' THEN t_beach END AS beach, beach_status,
    CASE WHEN water_temperature_status = 'ok' THEN p_temp END AS water_temperature, water_temperature_status,
    CASE WHEN turbidity_status = 'ok' THEN p_turb END AS turbidity, turbidity_status,
    CASE WHEN battery_life_status = 'ok' THEN p_batt END AS battery_life, battery_life_status,
    CASE WHEN measurement_id_status = 'ok' THEN p_id END AS measurement_id, measurement_id_status
  FROM sensor_status
)
