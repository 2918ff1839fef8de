SELECT CAST(created_at AS DATE) AS day, table_name, reason, count(*) AS rows FROM quarantine_log
WHERE created_at IS NOT NULL GROUP BY ALL
