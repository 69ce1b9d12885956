-- Gap rule within each (address, 30-second arrival slice).
WITH ev AS (
  SELECT DISTINCT ON (seq) seq, unix_time, category_id, ip, event, epoch_us("timestamp") AS ts_us
  FROM click_events
  WHERE event IN ('click', 'view') AND ip IS NOT NULL
),
e AS (SELECT *, ts_us - (ts_us % 30000000) AS s FROM ev),
g AS (
  SELECT ip, s, event, unix_time - max(CASE WHEN event = 'click' THEN unix_time END) OVER (
           PARTITION BY ip, s ORDER BY unix_time, seq
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS gap
  FROM e WHERE unix_time IS NOT NULL
),
m AS (SELECT ip, s, max(CASE WHEN event = 'view' THEN gap END) AS max_gap FROM g GROUP BY ip, s)
SELECT a.ip, make_timestamp(a.s) AS slice_start, m.max_gap,
       (m.max_gap IS NULL OR m.max_gap > 250) AS flagged
FROM (SELECT DISTINCT ip, s FROM e) a LEFT JOIN m USING (ip, s)
