-- Per arrival hour: rows by delay between client time and arrival.
WITH r AS (
  SELECT DISTINCT ON (seq) seq, unix_time, epoch_us("timestamp") AS ts_us FROM click_events
),
d AS (SELECT ts_us - (ts_us % 3600000000) AS h, unix_time, (ts_us // 1000000) - unix_time AS delay FROM r)
SELECT make_timestamp(h) AS hour_start, count(*) AS rows,
       count(*) FILTER (WHERE unix_time IS NULL) AS no_time,
       count(*) FILTER (WHERE delay < 0) AS ahead,
       count(*) FILTER (WHERE delay > 60) AS late_1m,
       count(*) FILTER (WHERE delay > 600) AS late_10m,
       count(*) FILTER (WHERE delay > 86400) AS late_1d,
       max(delay) AS max_delay
FROM d GROUP BY h
