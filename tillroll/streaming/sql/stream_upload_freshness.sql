SELECT created_at::DATE AS upload_day, trim(source, ' ') AS source, count(*) AS uploads,
       count(*) FILTER (upper(status) = 'COMPLETED') AS completed,
       count(*) FILTER (upper(status) = 'FAILED') AS failed,
       count(*) FILTER (created_at::DATE - receipt_date > 7) AS late_uploads,
       count(*) FILTER (updated_at > created_at + INTERVAL 4 HOURS) AS slow_updates
FROM raw_receipts
WHERE created_at IS NOT NULL
GROUP BY 1, 2
