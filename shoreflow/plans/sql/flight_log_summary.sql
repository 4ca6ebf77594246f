WITH lines AS (
  SELECT list_transform(
           regexp_extract_all(regexp_replace(line, '\r$', '') || ',', '("(?:[^"]|"")*"|[^,"]*|[^,]*),', 1),
           lambda f: CASE WHEN f = '' THEN NULL
                          WHEN f LIKE '"%"' AND length(f) >= 2 THEN replace(f[2:-2], '""', '"')
                          ELSE f END) AS f
  FROM flight_log_lines WHERE line_no <> 1
)
SELECT f[2] AS drone_serial, count(*) AS points,
       min(CASE WHEN regexp_full_match(f[1], '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(f[1], '%Y-%m-%d %H:%M:%S') END) AS first_time,
       max(CASE WHEN regexp_full_match(f[1], '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(f[1], '%Y-%m-%d %H:%M:%S') END) AS last_time,
       max(CASE WHEN regexp_full_match(f[5], '[+-]?[0-9]+(?:\.[0-9]*)?(?:[eE][+-]?[0-9]+)?') THEN TRY_CAST(f[5] AS DOUBLE) END) AS max_alt_m,
       min(CASE WHEN regexp_full_match(f[7], '[+-]?[0-9]+') THEN TRY_CAST(f[7] AS INTEGER) END) AS min_battery_pct
FROM lines WHERE f[2] IS NOT NULL GROUP BY f[2]
