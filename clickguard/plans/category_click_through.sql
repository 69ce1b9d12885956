-- Clicks, views and click-through ratio per category and client-time hour.
WITH ev AS (
  SELECT DISTINCT ON (seq) seq, unix_time, category_id, ip, event, epoch_us("timestamp") AS ts_us
  FROM click_events
  WHERE event IN ('click', 'view') AND ip IS NOT NULL
),
e AS (SELECT category_id, unix_time - (unix_time % 3600) AS h, event FROM ev WHERE unix_time IS NOT NULL)
SELECT category_id, make_timestamp(h * 1000000) AS hour_start,
       count(*) FILTER (WHERE event = 'click') AS clicks,
       count(*) FILTER (WHERE event = 'view') AS views,
       CASE WHEN count(*) FILTER (WHERE event = 'view') > 0
            THEN count(*) FILTER (WHERE event = 'click') / count(*) FILTER (WHERE event = 'view') END AS ctr
FROM e GROUP BY category_id, h
