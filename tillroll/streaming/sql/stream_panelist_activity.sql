-- uses: dim_user
SELECT user_key, total_receipts, total_items, first_transaction_date, last_transaction_date,
       distinct_stores, is_active
FROM dim_user
WHERE total_items > 0
