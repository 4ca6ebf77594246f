WITH
-- include: orders
, names AS (
  SELECT order_country_name AS name, count(*) AS orders FROM parsed_orders
  WHERE len(string_split(regexp_replace(line, '"(?:[^"]|"")*"', '', 'g'), ',')) = 8 AND order_country_name IS NOT NULL
  GROUP BY ALL
),
ranked AS (
  SELECT a.name, a.orders, b.name AS suggested_name, b.orders AS suggested_orders,
         row_number() OVER (PARTITION BY a.name ORDER BY b.orders DESC, b.name COLLATE "binary") AS place
  FROM names a JOIN names b ON a.name <> b.name AND b.orders > a.orders AND levenshtein(lower(a.name), lower(b.name)) <= 2
)
SELECT name AS order_country_name, orders, suggested_name, suggested_orders FROM ranked WHERE place = 1
