-- Stored list merged with the detectors' output: largest non-null stamp per address.
SELECT ip, max(block_date) AS block_date
FROM (SELECT ip, block_date FROM block_list UNION ALL SELECT ip, block_date FROM block_updates)
GROUP BY ip
