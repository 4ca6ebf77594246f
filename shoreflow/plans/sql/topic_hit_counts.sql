WITH
-- include: word_events
, hits AS (
  SELECT e.source, unnest(t.topics) AS topic FROM word_events e JOIN word_topics t ON e.word = t.word
),
mentions AS (SELECT source, word AS topic FROM word_events WHERE word IN (SELECT topic FROM topic_keywords)),
both_ AS (
  SELECT source, topic, 1 AS hit, 0 AS mention FROM hits
  UNION ALL SELECT source, topic, 0, 1 FROM mentions
)
SELECT source, topic, sum(hit)::BIGINT AS hits, sum(mention)::BIGINT AS mentions FROM both_ GROUP BY ALL
