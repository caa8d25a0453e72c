-- uses: stg_users, stg_transactions
SELECT md5(user_id) AS user_key, user_id, gender, user_created_at AS signup_date,
       count(DISTINCT receipt_id) AS total_receipts, count(transaction_id) AS total_items,
       min(transaction_date) AS first_transaction_date,
       max(transaction_date) AS last_transaction_date,
       count(DISTINCT store_name) AS distinct_stores, 1::DOUBLE AS panel_weight,
       (max(transaction_date) >= DATE '2026-03-31' - 60) IS TRUE AS is_active
FROM stg_users LEFT JOIN stg_transactions USING (user_id)
GROUP BY user_id, gender, user_created_at
