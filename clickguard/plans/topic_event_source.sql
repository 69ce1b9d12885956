-- Both event topics from their earliest offsets, values decoded to text.
SELECT topic, partition, "offset", CASE WHEN value IS NULL THEN NULL ELSE decode(value) END AS value, "timestamp"
FROM topic_messages WHERE topic IN ('edge-events', 'app-events')
