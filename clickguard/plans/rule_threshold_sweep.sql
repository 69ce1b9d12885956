-- Confusion counts of the rate and category rules over a grid of limits.
WITH ev AS (
  SELECT DISTINCT ON (seq) seq, unix_time, category_id, ip, event, epoch_us("timestamp") AS ts_us
  FROM click_events
  WHERE event IN ('click', 'view') AND ip IS NOT NULL
),
w AS (
  SELECT ip, count(*) AS n,
         count(DISTINCT category_id) + max(CASE WHEN category_id IS NULL THEN 1 ELSE 0 END) AS c
  FROM ev GROUP BY ip, ts_us - (ts_us % 600000000)
),
p AS (SELECT ip, max(n) AS pn, max(c) AS pc FROM w GROUP BY ip),
v AS (SELECT ip, arg_max(is_bot, (labeled_at, is_bot)) AS is_bot FROM ip_labels GROUP BY ip),
s AS (SELECT p.*, v.is_bot FROM p JOIN v USING (ip)),
grid AS (
  SELECT 'rate' AS rule, x AS lim FROM (VALUES (50), (100), (150), (200), (300), (400)) t(x)
  UNION ALL SELECT 'categories', x FROM (VALUES (3), (4), (5), (6), (8), (10)) t(x)
),
f AS (SELECT rule, lim, is_bot, CASE WHEN rule = 'rate' THEN pn > lim ELSE pc > lim END AS flag FROM s, grid),
c AS (
  SELECT rule, lim, count(*) FILTER (WHERE flag AND is_bot) AS tp, count(*) FILTER (WHERE flag AND NOT is_bot) AS fp,
         count(*) FILTER (WHERE NOT flag AND is_bot) AS fn
  FROM f GROUP BY rule, lim
)
SELECT rule, CAST(lim AS BIGINT) AS "limit", tp, fp, fn,
       CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall
FROM c
