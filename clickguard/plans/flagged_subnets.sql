-- Networks of addresses flagged in any window, with their addresses and events.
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
ips AS (SELECT ip, sum(events) AS events FROM fl GROUP BY ip HAVING bool_or(flagged)),
n AS (
  SELECT *, CASE
    WHEN regexp_full_match(ip, '[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+')
      THEN regexp_extract(ip, '^([0-9]+\.[0-9]+\.[0-9]+)\.', 1) || '.0/24'
    WHEN length(ip) - length(replace(ip, ':', '')) >= 3
      THEN lower(array_to_string(string_split(ip, ':')[1:3], ':')) || '::/48'
    ELSE 'other' END AS subnet
  FROM ips
)
SELECT subnet, count(*) AS flagged_ips, sum(events) AS events FROM n GROUP BY subnet
