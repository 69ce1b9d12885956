-- Per-address behaviour measures over the whole input.
WITH ev AS (
  SELECT DISTINCT ON (seq) seq, unix_time, category_id, ip, event, epoch_us("timestamp") AS ts_us
  FROM click_events
  WHERE event IN ('click', 'view') AND ip IS NOT NULL
),
w AS (
  SELECT ip, ts_us - (ts_us % 600000000) AS w, count(*) AS n,
         count(DISTINCT category_id) + max(CASE WHEN category_id IS NULL THEN 1 ELSE 0 END) AS c
  FROM ev GROUP BY 1, 2
),
pw AS (SELECT ip, count(*) AS windows, max(n) AS max_window_events, max(c) AS max_window_categories
       FROM w GROUP BY ip),
pi AS (
  SELECT ip, count(*) AS events, count(*) FILTER (WHERE event = 'click') AS clicks,
         count(*) FILTER (WHERE event = 'view') AS views,
         count(DISTINCT category_id) + max(CASE WHEN category_id IS NULL THEN 1 ELSE 0 END) AS categories
  FROM ev GROUP BY ip
),
g AS (
  SELECT ip, event, unix_time - max(CASE WHEN event = 'click' THEN unix_time END) OVER (
           PARTITION BY ip ORDER BY unix_time, seq
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS gap
  FROM ev WHERE unix_time IS NOT NULL
),
m AS (SELECT ip, max(CASE WHEN event = 'view' THEN gap END) AS max_gap FROM g GROUP BY ip)
SELECT pi.ip, events, clicks, views, categories, windows, max_window_events, max_window_categories,
       m.max_gap, clicks / events AS click_share
FROM pi JOIN pw USING (ip) LEFT JOIN m USING (ip)
