-- Message texts stripped of edge control characters, blank and null ones dropped.
WITH t AS (
  SELECT regexp_replace(decode(value), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS value, "timestamp"
  FROM topic_messages WHERE value IS NOT NULL
)
SELECT value, "timestamp" FROM t WHERE value <> ''
