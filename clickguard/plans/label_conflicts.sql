-- Addresses with both bot and human verdicts, with votes and the latest verdict.
SELECT ip, count(*) FILTER (WHERE is_bot) AS bot_votes, count(*) FILTER (WHERE NOT is_bot) AS human_votes,
       arg_max(is_bot, (labeled_at, is_bot)) AS verdict
FROM ip_labels GROUP BY ip
HAVING count(*) FILTER (WHERE is_bot) > 0 AND count(*) FILTER (WHERE NOT is_bot) > 0
