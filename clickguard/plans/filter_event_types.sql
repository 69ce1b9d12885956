-- Landed rows whose type is exactly 'click' or 'view'.
SELECT seq, unix_time, category_id, ip, event, "timestamp" FROM click_events WHERE event IN ('click', 'view')
