SELECT id AS receipt_id, user_id, trim(store_name, ' ') AS store_name, receipt_date,
       trim(receipt_time, ' ') AS receipt_time, total_amount,
       trim(payment_method, ' ') AS payment_method, ifnull(total_savings, 0) AS total_savings,
       trim(store_branch, ' ') AS store_branch, 'COMPLETED' AS status,
       trim(source, ' ') AS source, created_at
FROM raw_receipts
WHERE upper(raw_receipts.status) = 'COMPLETED'
