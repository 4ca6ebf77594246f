WITH
-- include: word_events
SELECT source, word, count(*) AS n FROM word_events GROUP BY ALL
