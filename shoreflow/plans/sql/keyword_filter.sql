WITH
-- include: word_events
SELECT "partition", "offset", source, word FROM word_events WHERE word IN (SELECT word FROM keyword_list)
