-- Message bytes of both topics as text, with their record time.
SELECT CASE WHEN value IS NULL THEN NULL ELSE decode(value) END AS value, "timestamp" FROM topic_messages
