WITH
-- include: orders
, counts AS (SELECT order_country_name, order_ecommerce_website_name, count(*) AS orders FROM parsed_orders GROUP BY ALL)
SELECT *, orders / sum(orders) OVER (PARTITION BY order_country_name) AS share FROM counts
