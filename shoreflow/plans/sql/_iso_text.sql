iso_parse AS (
  SELECT src, iso_text,
    CASE WHEN regexp_full_match(iso_text, '(\d{4})(?:-(\d{2})(?:-(\d{2})(?:T([01]\d|2[0-3])(?::([0-5]\d)(?::([0-5]\d)(?:\.(\d+))?)?)?(Z|[+-]\d{2}(?::?\d{2})?)?)?)?)?')
              AND substr(iso_text, 1, 4)::INT >= 1 THEN
      try_strptime(
        substr(iso_text, 1, 4) || '-' || coalesce(nullif(iso.mo, ''), '01') || '-' || coalesce(nullif(iso.d, ''), '01')
        || ' ' || coalesce(nullif(iso.h, ''), '00') || ':' || coalesce(nullif(iso.mi, ''), '00') || ':'
        || coalesce(nullif(iso.s, ''), '00') || '.' || rpad(left(iso.f, 6), 6, '0'),
        '%Y-%m-%d %H:%M:%S.%f')
      - to_minutes(CASE WHEN iso.z IN ('', 'Z') THEN 0
                        ELSE (CASE WHEN iso.z LIKE '-%' THEN -1 ELSE 1 END)
                             * (substr(iso.z, 2, 2)::INT * 60
                                + coalesce(nullif(regexp_extract(iso.z, '^[+-]\d{2}:?(\d{2})?$', 1), '')::INT, 0)) END)
    END AS iso_ts
  FROM (SELECT *, regexp_extract(iso_text,
          '^\d{4}(?:-(\d{2})(?:-(\d{2})(?:T([01]\d|2[0-3])(?::([0-5]\d)(?::([0-5]\d)(?:\.(\d+))?)?)?(Z|[+-]\d{2}(?::?\d{2})?)?)?)?)?$',
          ['mo', 'd', 'h', 'mi', 's', 'f', 'z']) AS iso FROM iso_input)
)
