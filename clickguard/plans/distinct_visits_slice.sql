-- Distinct (address, category) pairs per 30-second slice.
WITH ev AS (
  SELECT DISTINCT ON (seq) seq, unix_time, category_id, ip, event, epoch_us("timestamp") AS ts_us
  FROM click_events
  WHERE event IN ('click', 'view') AND ip IS NOT NULL
)
SELECT DISTINCT ip, category_id, make_timestamp(ts_us - (ts_us % 30000000)) AS slice_start
FROM ev
