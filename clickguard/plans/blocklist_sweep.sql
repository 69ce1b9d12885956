-- Entries still valid at 2026-03-03 00:00 UTC (1772496000000 ms) with a 600 s lifetime.
SELECT ip, block_date FROM block_list WHERE block_date >= 1772496000000 - 600000
