WITH
-- include: orders
, checked AS (
  SELECT "partition", "offset", line,
         list_filter([
           CASE WHEN len(string_split(regexp_replace(line, '"(?:[^"]|"")*"', '', 'g'), ',')) <> 8 THEN 'field_count' END,
           CASE WHEN order_id IS NULL THEN 'order_id' END,
           CASE WHEN order_amount IS NULL THEN 'order_amount' END,
           CASE WHEN order_time IS NULL THEN 'order_datetime' END], lambda x: x IS NOT NULL) AS reasons
  FROM parsed_orders
)
SELECT * FROM checked WHERE len(reasons) > 0
