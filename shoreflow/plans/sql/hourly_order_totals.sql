WITH
-- include: orders
SELECT order_country_name, date_trunc('hour', order_time) AS hour_start, count(*) AS orders,
       sum(order_amount::DECIMAL(28, 6))::DOUBLE AS total_amount
FROM parsed_orders WHERE order_time IS NOT NULL GROUP BY ALL
