WITH
-- include: orders
SELECT "partition", "offset", broker_time, order_id, order_product_name, order_card_type, order_amount,
       order_datetime, order_country_name, order_city_name, order_ecommerce_website_name
FROM parsed_orders
