WITH
-- include: word_events
SELECT "partition", "offset", source, word AS topic FROM word_events WHERE word IN (SELECT topic FROM topic_keywords)
