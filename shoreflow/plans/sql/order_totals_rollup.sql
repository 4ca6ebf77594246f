WITH
-- include: orders
SELECT CASE grouping(order_country_name, order_city_name) WHEN 0 THEN 'city' WHEN 1 THEN 'country' ELSE 'all' END AS level,
       order_country_name, order_city_name, count(*) AS orders,
       sum(order_amount::DECIMAL(28, 6))::DOUBLE AS total_amount
FROM parsed_orders GROUP BY ROLLUP (order_country_name, order_city_name)
