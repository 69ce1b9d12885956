-- Confusion counts, precision and recall of each tumbling rule and their union.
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
r AS (SELECT ip, bool_or(n > 200) AS by_rate, bool_or(c > 5) AS by_categories FROM w GROUP BY ip),
g AS (
  SELECT ip, event, unix_time - max(CASE WHEN event = 'click' THEN unix_time END) OVER (
           PARTITION BY ip ORDER BY unix_time, seq
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS gap
  FROM ev WHERE unix_time IS NOT NULL
),
m AS (SELECT ip, max(CASE WHEN event = 'view' THEN gap END) AS max_gap FROM g GROUP BY ip),
v AS (SELECT ip, arg_max(is_bot, (labeled_at, is_bot)) AS is_bot FROM ip_labels GROUP BY ip),
f AS (
  SELECT r.ip, v.is_bot, by_rate, by_categories, (m.max_gap IS NULL OR m.max_gap > 250) AS by_gap
  FROM r LEFT JOIN m USING (ip) JOIN v USING (ip)
),
s AS (
  SELECT 'rate' AS rule, by_rate AS flag, is_bot FROM f
  UNION ALL SELECT 'categories', by_categories, is_bot FROM f
  UNION ALL SELECT 'gap', by_gap, is_bot FROM f
  UNION ALL SELECT 'any', by_rate OR by_categories OR by_gap, is_bot FROM f
),
c AS (
  SELECT rule, count(*) FILTER (WHERE flag AND is_bot) AS tp, count(*) FILTER (WHERE flag AND NOT is_bot) AS fp,
         count(*) FILTER (WHERE NOT flag AND is_bot) AS fn, count(*) FILTER (WHERE NOT flag AND NOT is_bot) AS tn
  FROM s GROUP BY rule
)
SELECT rule, tp, fp, fn, tn,
       CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall
FROM c
