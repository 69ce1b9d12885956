-- Stored list without addresses whose latest verdict (bot winning a tie) is human.
WITH v AS (SELECT ip, arg_max(is_bot, (labeled_at, is_bot)) AS is_bot FROM ip_labels GROUP BY ip)
SELECT b.ip, b.block_date FROM block_list b
WHERE NOT EXISTS (SELECT 1 FROM v WHERE v.ip = b.ip AND NOT v.is_bot)
