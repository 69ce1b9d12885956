-- Payload texts (edge control characters removed) occurring in more than one record.
WITH t AS (
  SELECT regexp_replace(decode(value), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS payload, "timestamp"
  FROM topic_messages WHERE value IS NOT NULL
)
SELECT payload, count(*) AS copies, min("timestamp") AS first_time, max("timestamp") AS last_time
FROM t WHERE payload <> '' GROUP BY payload HAVING count(*) > 1
