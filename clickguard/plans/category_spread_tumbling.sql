-- Addresses with more than five distinct categories (null counts once) in a tumbling window.
WITH ev AS (
  SELECT DISTINCT ON (seq) seq, unix_time, category_id, ip, event, epoch_us("timestamp") AS ts_us
  FROM click_events
  WHERE event IN ('click', 'view') AND ip IS NOT NULL
),
v AS (SELECT DISTINCT ip, category_id, ts_us - (ts_us % 600000000) AS w FROM ev)
SELECT ip, make_timestamp(w) AS window_start, make_timestamp(w + 600000000) AS window_end,
       count(*) AS categories
FROM v GROUP BY ip, w HAVING count(*) > 5
