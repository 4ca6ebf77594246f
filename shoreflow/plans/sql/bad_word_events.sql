WITH
-- include: word_events
, reasons AS (
  SELECT "partition", "offset",
         CASE WHEN text IS NULL THEN 'null_value'
              WHEN kind IS DISTINCT FROM 'OBJECT' THEN 'not_json'
              WHEN word_type IS NULL OR word_type = 'NULL' THEN 'no_word'
              WHEN word_type <> 'VARCHAR' THEN 'word_not_string' END AS reason,
         text
  FROM word_parsed
)
SELECT * FROM reasons WHERE reason IS NOT NULL
