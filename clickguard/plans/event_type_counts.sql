-- Landed events (one per seq) per arrival hour and event type as stored.
WITH r AS (SELECT DISTINCT ON (seq) seq, event, epoch_us("timestamp") AS ts_us FROM click_events)
SELECT make_timestamp(ts_us - (ts_us % 3600000000)) AS hour_start, event, count(*) AS events
FROM r GROUP BY 1, 2
