WITH
-- include: clean_docs
, ranked AS (
  SELECT DISTINCT *, row_number() OVER (ORDER BY broker_time DESC, "partition" DESC, "offset" DESC) AS rank
  FROM (SELECT DISTINCT * FROM clean_decoded) WHERE ts IS NOT NULL
)
SELECT rank::INT AS rank, "partition", "offset", timezone('Asia/Calcutta', ts::TIMESTAMPTZ) AS x, water_temperature AS y
FROM ranked WHERE rank <= 10
