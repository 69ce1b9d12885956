-- Addresses with more than 200 events in a 10-minute window sliding by 30 s.
WITH ev AS (
  SELECT DISTINCT ON (seq) seq, unix_time, category_id, ip, event, epoch_us("timestamp") AS ts_us
  FROM click_events
  WHERE event IN ('click', 'view') AND ip IS NOT NULL
),
sl AS (SELECT ip, ts_us - (ts_us % 30000000) AS s FROM ev),
win AS (SELECT ip, s - i * 30000000 AS w FROM sl, range(20) r(i))
SELECT ip, make_timestamp(w) AS window_start, make_timestamp(w + 600000000) AS window_end,
       count(*) AS events
FROM win GROUP BY ip, w HAVING count(*) > 200
