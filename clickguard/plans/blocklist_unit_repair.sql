-- Stamps below 100,000,000,000 are seconds and are scaled to milliseconds.
SELECT ip,
       CASE WHEN block_date < 100000000000 THEN block_date * 1000 ELSE block_date END AS block_date,
       coalesce(block_date < 100000000000, false) AS repaired
FROM block_list
