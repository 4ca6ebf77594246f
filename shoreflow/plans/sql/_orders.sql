order_lines AS (
  SELECT "partition", "offset", "timestamp" AS broker_time,
         coalesce(try(decode("value")), replace(decode("value", 'replace'), '?', '�')) AS line
  FROM order_feed WHERE "value" IS NOT NULL
),
order_split AS (
  SELECT *, list_transform(
              regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,"]*|[^,]*),', 1),
              lambda f: CASE WHEN f = '' THEN NULL
                             WHEN f LIKE '"%"' AND length(f) >= 2 THEN replace(f[2:-2], '""', '"')
                             ELSE f END) AS fields
  FROM order_lines
),
parsed_orders AS (
  SELECT "partition", "offset", broker_time, line, fields,
    CASE WHEN regexp_full_match(fields[1], '[+-]?[0-9]+') THEN TRY_CAST(fields[1] AS INTEGER) END AS order_id,
    fields[2] AS order_product_name, fields[3] AS order_card_type,
    CASE WHEN regexp_full_match(fields[4], '[+-]?[0-9]+(?:\.[0-9]*)?(?:[eE][+-]?[0-9]+)?')
         THEN TRY_CAST(fields[4] AS DOUBLE) END AS order_amount,
    fields[5] AS order_datetime, fields[6] AS order_country_name, fields[7] AS order_city_name,
    fields[8] AS order_ecommerce_website_name,
    CASE WHEN regexp_full_match(fields[5], '\d{4}-\d{2}-\d{2} ?\d{2}:\d{2}:\d{2}')
         THEN try_strptime(substr(fields[5], 1, 10) || ' ' || right(fields[5], 8), '%Y-%m-%d %H:%M:%S') END AS order_time
  FROM order_split
)
