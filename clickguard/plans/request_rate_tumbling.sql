-- Addresses with more than 200 events in a tumbling 10-minute arrival window.
WITH ev AS (
  SELECT DISTINCT ON (seq) seq, unix_time, category_id, ip, event, epoch_us("timestamp") AS ts_us
  FROM click_events
  WHERE event IN ('click', 'view') AND ip IS NOT NULL
)
SELECT ip, make_timestamp(w) AS window_start, make_timestamp(w + 600000000) AS window_end,
       count(*) AS events
FROM (SELECT ip, ts_us - (ts_us % 600000000) AS w FROM ev)
GROUP BY ip, w
HAVING count(*) > 200
