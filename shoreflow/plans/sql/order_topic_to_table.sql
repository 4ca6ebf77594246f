-- include: parse_orders_rows
