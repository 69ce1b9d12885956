-- Distinct (slice, category) pairs per sliding window, over five.
WITH ev AS (
  SELECT DISTINCT ON (seq) seq, unix_time, category_id, ip, event, epoch_us("timestamp") AS ts_us
  FROM click_events
  WHERE event IN ('click', 'view') AND ip IS NOT NULL
),
p AS (SELECT DISTINCT ip, category_id, ts_us - (ts_us % 30000000) AS s FROM ev),
win AS (SELECT ip, s - i * 30000000 AS w FROM p, range(20) r(i))
SELECT ip, make_timestamp(w) AS window_start, make_timestamp(w + 600000000) AS window_end,
       count(*) AS pairs
FROM win GROUP BY ip, w HAVING count(*) > 5
