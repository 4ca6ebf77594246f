word_messages AS (
  SELECT "partition", "offset", "timestamp" AS broker_time,
         coalesce(try(decode("value")), replace(decode("value", 'replace'), '?', '�')) AS text
  FROM word_feed
),
word_parsed AS (
  SELECT *, try(json_type(text)) AS kind,
         CASE WHEN try(json_type(text)) = 'OBJECT' THEN json_type(text, '$.word') END AS word_type,
         CASE WHEN try(json_type(text)) = 'OBJECT' THEN json_type(text, '$.source') END AS source_type
  FROM word_messages
),
word_events AS (
  SELECT "partition", "offset", broker_time,
         CASE WHEN source_type = 'VARCHAR' THEN json_extract_string(text, '$.source') END AS source,
         json_extract_string(text, '$.word') AS word
  FROM word_parsed WHERE kind = 'OBJECT' AND word_type = 'VARCHAR'
),
keyword_list AS (
  SELECT topic_pos, topic, unnest(keywords) AS word, generate_subscripts(keywords, 1) AS kw_pos FROM topic_keywords
),
word_topics AS (
  SELECT word, list(topic ORDER BY topic_pos, kw_pos) AS topics FROM keyword_list GROUP BY word
)
