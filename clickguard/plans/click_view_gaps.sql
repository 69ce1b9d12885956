-- Each view with the time of the latest click at or before it in (unix_time, seq) order.
WITH ev AS (
  SELECT DISTINCT ON (seq) seq, unix_time, category_id, ip, event, epoch_us("timestamp") AS ts_us
  FROM click_events
  WHERE event IN ('click', 'view') AND ip IS NOT NULL
),
g AS (
  SELECT seq, ip, unix_time, event,
         max(CASE WHEN event = 'click' THEN unix_time END) OVER (
           PARTITION BY ip ORDER BY unix_time, seq
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS click_time
  FROM ev WHERE unix_time IS NOT NULL
)
SELECT seq, ip, unix_time, click_time, unix_time - click_time AS gap
FROM g WHERE event = 'view'
