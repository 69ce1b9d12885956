-- The ten busiest addresses of each tumbling window, ties by address.
WITH ev AS (
  SELECT DISTINCT ON (seq) seq, unix_time, category_id, ip, event, epoch_us("timestamp") AS ts_us
  FROM click_events
  WHERE event IN ('click', 'view') AND ip IS NOT NULL
),
c AS (SELECT ts_us - (ts_us % 600000000) AS w, ip, count(*) AS events FROM ev GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY w ORDER BY events DESC, ip COLLATE "C" ASC) AS rank FROM c)
SELECT make_timestamp(w) AS window_start, CAST(rank AS INTEGER) AS rank, ip, events FROM r WHERE rank <= 10
