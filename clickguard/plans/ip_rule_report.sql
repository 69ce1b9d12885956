-- Per address and tumbling window: rule measures and verdicts.
WITH ev AS (
  SELECT DISTINCT ON (seq) seq, unix_time, category_id, ip, event, epoch_us("timestamp") AS ts_us
  FROM click_events
  WHERE event IN ('click', 'view') AND ip IS NOT NULL
),
e AS (SELECT *, ts_us - (ts_us % 600000000) AS w FROM ev),
m AS (
  SELECT ip, w, count(*) AS events, count(*) FILTER (WHERE event = 'click') AS clicks,
         count(*) FILTER (WHERE event = 'view') AS views,
         count(DISTINCT category_id) + max(CASE WHEN category_id IS NULL THEN 1 ELSE 0 END) AS categories
  FROM e GROUP BY ip, w
),
g AS (
  SELECT ip, w, event, unix_time - max(CASE WHEN event = 'click' THEN unix_time END) OVER (
           PARTITION BY ip, w ORDER BY unix_time, seq
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS gap
  FROM e WHERE unix_time IS NOT NULL
),
x AS (SELECT ip, w, max(CASE WHEN event = 'view' THEN gap END) AS max_gap FROM g GROUP BY ip, w)
SELECT m.ip, make_timestamp(m.w) AS window_start, events, clicks, views, categories, x.max_gap,
       events > 200 AS by_rate, categories > 5 AS by_categories,
       (x.max_gap IS NULL OR x.max_gap > 250) AS by_gap
FROM m LEFT JOIN x USING (ip, w)
