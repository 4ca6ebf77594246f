-- include: order_totals_rows
