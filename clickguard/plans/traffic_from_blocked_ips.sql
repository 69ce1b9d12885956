-- Events arriving while their address stood blocked by some detector stamp.
WITH ev AS (
  SELECT DISTINCT ON (seq) seq, ip, epoch_ms("timestamp") AS t
  FROM click_events WHERE event IN ('click', 'view') AND ip IS NOT NULL
),
b AS (
  SELECT DISTINCT ip, CASE WHEN block_date < 100000000000 THEN block_date * 1000 ELSE block_date END AS d
  FROM block_updates
),
x AS (
  SELECT ev.ip, EXISTS (SELECT 1 FROM b WHERE b.ip = ev.ip AND ev.t >= b.d AND ev.t < b.d + 600000) AS blocked
  FROM ev
)
SELECT ip, count(*) AS events, count(*) FILTER (WHERE blocked) AS blocked_events
FROM x GROUP BY ip HAVING count(*) FILTER (WHERE blocked) > 0
