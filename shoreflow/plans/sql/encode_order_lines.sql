-- Fields holding a comma or a double quote are quoted with inner quotes doubled; nulls are empty.
SELECT o_orderkey AS seq,
       CASE WHEN (o_orderkey::VARCHAR) IS NULL THEN '' WHEN (o_orderkey::VARCHAR) LIKE '%,%' OR (o_orderkey::VARCHAR) LIKE '%"%' THEN '"' || replace(o_orderkey::VARCHAR, '"', '""') || '"' ELSE o_orderkey::VARCHAR END || ',' ||
       CASE WHEN (c_mktsegment) IS NULL THEN '' WHEN (c_mktsegment) LIKE '%,%' OR (c_mktsegment) LIKE '%"%' THEN '"' || replace(c_mktsegment, '"', '""') || '"' ELSE c_mktsegment END || ',' ||
       CASE WHEN (o_orderstatus) IS NULL THEN '' WHEN (o_orderstatus) LIKE '%,%' OR (o_orderstatus) LIKE '%"%' THEN '"' || replace(o_orderstatus, '"', '""') || '"' ELSE o_orderstatus END || ',' ||
       CASE WHEN (round_even(o_totalprice::DECIMAL(38, 10), 2)::DECIMAL(38, 2)::VARCHAR) IS NULL THEN '' WHEN (round_even(o_totalprice::DECIMAL(38, 10), 2)::DECIMAL(38, 2)::VARCHAR) LIKE '%,%' OR (round_even(o_totalprice::DECIMAL(38, 10), 2)::DECIMAL(38, 2)::VARCHAR) LIKE '%"%' THEN '"' || replace(round_even(o_totalprice::DECIMAL(38, 10), 2)::DECIMAL(38, 2)::VARCHAR, '"', '""') || '"' ELSE round_even(o_totalprice::DECIMAL(38, 10), 2)::DECIMAL(38, 2)::VARCHAR END || ',' ||
       CASE WHEN (strftime(o_orderdate, '%Y-%m-%d%H:%M:%S')) IS NULL THEN '' WHEN (strftime(o_orderdate, '%Y-%m-%d%H:%M:%S')) LIKE '%,%' OR (strftime(o_orderdate, '%Y-%m-%d%H:%M:%S')) LIKE '%"%' THEN '"' || replace(strftime(o_orderdate, '%Y-%m-%d%H:%M:%S'), '"', '""') || '"' ELSE strftime(o_orderdate, '%Y-%m-%d%H:%M:%S') END || ',' ||
       CASE WHEN (r_name) IS NULL THEN '' WHEN (r_name) LIKE '%,%' OR (r_name) LIKE '%"%' THEN '"' || replace(r_name, '"', '""') || '"' ELSE r_name END || ',' ||
       CASE WHEN (n_name) IS NULL THEN '' WHEN (n_name) LIKE '%,%' OR (n_name) LIKE '%"%' THEN '"' || replace(n_name, '"', '""') || '"' ELSE n_name END || ',' ||
       CASE WHEN ('www.example.com') IS NULL THEN '' WHEN ('www.example.com') LIKE '%,%' OR ('www.example.com') LIKE '%"%' THEN '"' || replace('www.example.com', '"', '""') || '"' ELSE 'www.example.com' END AS line
FROM orders JOIN customer ON o_custkey = c_custkey JOIN nation ON c_nationkey = n_nationkey
JOIN region ON n_regionkey = r_regionkey
