WITH
-- include: store_docs
SELECT ts_ms, count(*) AS docs, min(_id COLLATE "binary") AS first_id FROM store_keys GROUP BY ts_ms HAVING count(*) > 1
