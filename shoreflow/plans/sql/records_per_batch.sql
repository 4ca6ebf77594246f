WITH
-- include: word_events
SELECT date_trunc('minute', broker_time) AS interval_start, count(*) AS records
FROM word_parsed WHERE kind = 'OBJECT' GROUP BY 1
