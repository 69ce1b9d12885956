-- Runs of consecutive flagged 10-minute windows per address.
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
r AS (SELECT ip, w, w - 600000000 * row_number() OVER (PARTITION BY ip ORDER BY w) AS run
      FROM fl WHERE flagged)
SELECT ip, make_timestamp(min(w)) AS streak_start, make_timestamp(max(w) + 600000000) AS streak_end,
       count(*) AS windows
FROM r GROUP BY ip, run
