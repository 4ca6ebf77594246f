WITH
-- include: orders
, sums AS (
  SELECT order_country_name, order_product_name, sum(order_amount::DECIMAL(28, 6))::DOUBLE AS total_amount
  FROM parsed_orders WHERE order_product_name IS NOT NULL AND order_amount IS NOT NULL GROUP BY ALL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY order_country_name
                               ORDER BY total_amount DESC, order_product_name COLLATE "binary" ASC) AS rank
  FROM sums
)
SELECT order_country_name, rank::INT AS rank, order_product_name, total_amount FROM ranked WHERE rank <= 3
