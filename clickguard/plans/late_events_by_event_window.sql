-- Per client-time window: events, and those arriving 600 s or a day after it closed.
WITH ev AS (
  SELECT DISTINCT ON (seq) seq, unix_time, category_id, ip, event, epoch_us("timestamp") AS ts_us
  FROM click_events
  WHERE event IN ('click', 'view') AND ip IS NOT NULL
),
e AS (SELECT unix_time - (unix_time % 600) AS w, ts_us FROM ev WHERE unix_time IS NOT NULL)
SELECT make_timestamp(w * 1000000) AS window_start, count(*) AS events,
       count(*) FILTER (WHERE ts_us > (w + 600 + 600) * 1000000) AS late,
       count(*) FILTER (WHERE ts_us > (w + 600 + 86400) * 1000000) AS very_late
FROM e GROUP BY w
