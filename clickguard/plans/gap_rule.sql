-- Largest click-to-view gap per address over its whole history; flagged when none or over 250 s.
WITH ev AS (
  SELECT DISTINCT ON (seq) seq, unix_time, category_id, ip, event, epoch_us("timestamp") AS ts_us
  FROM click_events
  WHERE event IN ('click', 'view') AND ip IS NOT NULL
),
g AS (
  SELECT ip, event, unix_time - max(CASE WHEN event = 'click' THEN unix_time END) OVER (
           PARTITION BY ip ORDER BY unix_time, seq
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS gap
  FROM ev WHERE unix_time IS NOT NULL
),
m AS (SELECT ip, max(CASE WHEN event = 'view' THEN gap END) AS max_gap FROM g GROUP BY ip)
SELECT a.ip, m.max_gap, (m.max_gap IS NULL OR m.max_gap > 250) AS flagged
FROM (SELECT DISTINCT ip FROM ev) a LEFT JOIN m USING (ip)
