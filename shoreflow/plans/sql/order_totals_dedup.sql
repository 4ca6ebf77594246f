WITH
-- include: orders
, one_copy AS (SELECT *, row_number() OVER (PARTITION BY line ORDER BY "partition", "offset") AS copy_no FROM parsed_orders)
SELECT order_country_name, order_city_name, sum(order_amount::DECIMAL(28, 6))::DOUBLE AS total_order_amount
FROM one_copy WHERE copy_no = 1 GROUP BY ALL
