-- Addresses blocked by the sliding rate, sliding category or per-slice gap rule, and when first.
WITH ev AS (
  SELECT DISTINCT ON (seq) seq, unix_time, category_id, ip, event, epoch_us("timestamp") AS ts_us
  FROM click_events
  WHERE event IN ('click', 'view') AND ip IS NOT NULL
),
e AS (SELECT *, ts_us - (ts_us % 30000000) AS s FROM ev),
rate AS (
  SELECT ip, s - i * 30000000 AS w FROM e, range(20) r(i)
),
rate_hit AS (SELECT ip, w FROM rate GROUP BY ip, w HAVING count(*) > 200),
p AS (SELECT DISTINCT ip, category_id, s FROM e),
cat AS (SELECT ip, s - i * 30000000 AS w FROM p, range(20) r(i)),
cat_hit AS (SELECT ip, w FROM cat GROUP BY ip, w HAVING count(*) > 5),
g AS (
  SELECT ip, s, event, unix_time - max(CASE WHEN event = 'click' THEN unix_time END) OVER (
           PARTITION BY ip, s ORDER BY unix_time, seq
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS gap
  FROM e WHERE unix_time IS NOT NULL
),
gm AS (SELECT ip, s, max(CASE WHEN event = 'view' THEN gap END) AS max_gap FROM g GROUP BY ip, s),
gap_hit AS (
  SELECT a.ip, a.s AS w FROM (SELECT DISTINCT ip, s FROM e) a LEFT JOIN gm USING (ip, s)
  WHERE gm.max_gap IS NULL OR gm.max_gap > 250
),
fired AS (
  SELECT ip, 'rate' AS rule, w FROM rate_hit
  UNION ALL SELECT ip, 'categories', w FROM cat_hit
  UNION ALL SELECT ip, 'gap', w FROM gap_hit
)
SELECT ip, bool_or(rule = 'rate') AS by_rate, bool_or(rule = 'categories') AS by_categories,
       bool_or(rule = 'gap') AS by_gap, make_timestamp(min(w)) AS first_flag
FROM fired GROUP BY ip
