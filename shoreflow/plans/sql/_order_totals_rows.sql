WITH
-- include: orders
SELECT order_country_name, order_city_name, sum(order_amount::DECIMAL(28, 6))::DOUBLE AS total_order_amount
FROM parsed_orders GROUP BY ALL
