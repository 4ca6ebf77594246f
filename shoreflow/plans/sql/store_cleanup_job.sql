WITH
-- include: store_docs
, surplus AS (
  SELECT _id FROM (SELECT _id, row_number() OVER (PARTITION BY ts_ms, is_error ORDER BY _id COLLATE "binary") AS place FROM store_keys)
  WHERE place > 1
)
SELECT _id, doc FROM reading_store WHERE _id NOT IN (SELECT _id FROM surplus)
