-- The stored list without the keys expired at 2026-03-03 00:00 UTC (1772496000000 ms).
SELECT ip, block_date FROM block_list b
WHERE NOT EXISTS (
  SELECT 1 FROM block_list e
  WHERE e.ip = b.ip AND (e.block_date IS NULL OR e.block_date < 1772496000000 - 600000)
)
