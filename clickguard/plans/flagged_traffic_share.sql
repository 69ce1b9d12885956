-- Per tumbling window: events, events of addresses flagged in it, and the share.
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
fl AS (SELECT *, events > 200 OR categories > 5 AS flagged FROM wf)
SELECT make_timestamp(w) AS window_start, sum(events) AS events,
       sum(CASE WHEN flagged THEN events ELSE 0 END) AS flagged_events,
       sum(CASE WHEN flagged THEN events ELSE 0 END) / sum(events) AS share
FROM fl GROUP BY w
