WITH
-- include: word_events
SELECT e."partition", e."offset", 'keyword_hits' AS out_topic, e.source, e.word, t.topics, NULL::VARCHAR AS topic
FROM word_events e JOIN word_topics t ON e.word = t.word
UNION ALL
SELECT "partition", "offset", 'topic_mentions' AS out_topic, source, NULL::VARCHAR AS word, NULL::VARCHAR[] AS topics,
       word AS topic
FROM word_events WHERE word IN (SELECT topic FROM topic_keywords)
