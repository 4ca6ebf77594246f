WITH
-- include: orders
SELECT order_product_name, count(*) AS orders, sum(order_amount::DECIMAL(28, 6))::DOUBLE AS total_amount
FROM parsed_orders GROUP BY ALL
