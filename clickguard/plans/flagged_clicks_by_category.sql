-- Per category: clicks and views, and those of addresses flagged in any window.
WITH ev AS (
  SELECT DISTINCT ON (seq) seq, unix_time, category_id, ip, event, epoch_us("timestamp") AS ts_us
  FROM click_events
  WHERE event IN ('click', 'view') AND ip IS NOT NULL
),
wf AS (
  SELECT ip, ts_us - (ts_us % 600000000) AS w, count(*) AS events,
         count(DISTINCT category_id) + max(CASE WHEN category_id IS NULL THEN 1 ELSE 0 END) AS categories
  FROM ev GROUP BY ip, ts_us - (ts_us % 600000000)
),
fl AS (SELECT *, events > 200 OR categories > 5 AS flagged FROM wf),
ips AS (SELECT ip, bool_or(flagged) AS flagged FROM fl GROUP BY ip)
SELECT category_id, count(*) FILTER (WHERE event = 'click') AS clicks,
       count(*) FILTER (WHERE event = 'view') AS views,
       count(*) FILTER (WHERE event = 'click' AND flagged) AS flagged_clicks,
       count(*) FILTER (WHERE event = 'view' AND flagged) AS flagged_views
FROM ev JOIN ips USING (ip) GROUP BY category_id
