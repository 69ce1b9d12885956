-- Block stamps (seconds scaled to ms) merged into periods of [stamp, stamp + 600000).
WITH s AS (
  SELECT DISTINCT ip, CASE WHEN block_date < 100000000000 THEN block_date * 1000 ELSE block_date END AS d
  FROM block_updates WHERE block_date IS NOT NULL
),
r AS (
  SELECT ip, d, max(d + 600000) OVER (PARTITION BY ip ORDER BY d
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
  FROM s
),
e AS (
  SELECT ip, d, sum(CASE WHEN reach IS NULL OR d > reach THEN 1 ELSE 0 END)
                  OVER (PARTITION BY ip ORDER BY d ROWS UNBOUNDED PRECEDING) AS ep
  FROM r
)
SELECT ip, min(d) AS episode_start, max(d) + 600000 AS episode_end, count(*) AS stamps
FROM e GROUP BY ip, ep
