-- Addresses blocked by any tumbling rule, and by which rules.
WITH ev AS (
  SELECT DISTINCT ON (seq) seq, unix_time, category_id, ip, event, epoch_us("timestamp") AS ts_us
  FROM click_events
  WHERE event IN ('click', 'view') AND ip IS NOT NULL
),
w AS (
  SELECT ip, ts_us - (ts_us % 600000000) AS w, count(*) AS n, count(DISTINCT category_id)
         + max(CASE WHEN category_id IS NULL THEN 1 ELSE 0 END) AS c
  FROM ev GROUP BY ip, ts_us - (ts_us % 600000000)
),
r AS (SELECT ip, sum(n) AS events, bool_or(n > 200) AS by_rate, bool_or(c > 5) AS by_categories
      FROM w GROUP BY ip),
g AS (
  SELECT ip, event, unix_time - max(CASE WHEN event = 'click' THEN unix_time END) OVER (
           PARTITION BY ip ORDER BY unix_time, seq
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS gap
  FROM ev WHERE unix_time IS NOT NULL
),
m AS (SELECT ip, max(CASE WHEN event = 'view' THEN gap END) AS max_gap FROM g GROUP BY ip),
f AS (SELECT r.ip, r.events, r.by_rate, r.by_categories,
             (m.max_gap IS NULL OR m.max_gap > 250) AS by_gap
      FROM r LEFT JOIN m USING (ip))
SELECT ip, by_rate, by_categories, by_gap FROM f WHERE by_rate OR by_categories OR by_gap
