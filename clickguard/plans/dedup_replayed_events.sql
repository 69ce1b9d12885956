-- One row per ingest sequence number.
SELECT DISTINCT seq, unix_time, category_id, ip, event, "timestamp" FROM click_events
