-- First failing check per landed event, null when fit for detection.
WITH r AS (SELECT DISTINCT seq, unix_time, category_id, ip, event, epoch_us("timestamp") AS ts_us FROM click_events),
o AS (SELECT '(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])' AS oc, '[0-9A-Fa-f]{1,4}' AS h)
SELECT seq, CASE
  WHEN ip IS NULL THEN 'null_ip'
  WHEN NOT (regexp_full_match(ip, oc || '(\.' || oc || '){3}')
            OR regexp_full_match(ip, '((' || h || ':){7}' || h
               || '|(' || h || ':){1,7}:'
               || '|(' || h || ':){1,6}:' || h
               || '|(' || h || ':){1,5}(:' || h || '){1,2}'
               || '|(' || h || ':){1,4}(:' || h || '){1,3}'
               || '|(' || h || ':){1,3}(:' || h || '){1,4}'
               || '|(' || h || ':){1,2}(:' || h || '){1,5}'
               || '|' || h || ':(:' || h || '){1,6}'
               || '|:(:' || h || '){1,7}|::)')) THEN 'bad_ip'
  WHEN event IS NULL OR event NOT IN ('click', 'view') THEN 'bad_event'
  WHEN unix_time IS NULL THEN 'null_time'
  WHEN unix_time * 1000000 > ts_us + 300000000 THEN 'future_time'
  WHEN unix_time * 1000000 < ts_us - 604800000000 THEN 'old_time'
  WHEN category_id IS NULL THEN 'null_category'
END AS reason
FROM r, o
