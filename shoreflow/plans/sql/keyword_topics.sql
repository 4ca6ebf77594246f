WITH
-- include: word_events
SELECT e."partition", e."offset", e.source, e.word, t.topics FROM word_events e JOIN word_topics t ON e.word = t.word
