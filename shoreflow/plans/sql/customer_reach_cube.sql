SELECT grouping(order_year) = 0 AS by_year, grouping(country) = 0 AS by_country, grouping(priority) = 0 AS by_priority,
       order_year, country, priority, count(*) AS orders, count(DISTINCT o_custkey) AS customers
FROM (SELECT year(o_orderdate)::INT AS order_year, n_name AS country, o_orderpriority AS priority, o_custkey
      FROM orders LEFT JOIN (customer JOIN nation ON c_nationkey = n_nationkey) ON o_custkey = c_custkey)
GROUP BY CUBE (order_year, country, priority)
