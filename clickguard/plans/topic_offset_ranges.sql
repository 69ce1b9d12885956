-- Per topic partition: offsets present, missing count and time range.
SELECT topic, partition, min("offset") AS first_offset, max("offset") AS last_offset, count(*) AS records,
       max("offset") - min("offset") + 1 - count(*) AS missing,
       min("timestamp") AS first_time, max("timestamp") AS last_time
FROM topic_messages GROUP BY topic, partition
