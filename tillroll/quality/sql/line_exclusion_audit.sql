-- uses: stg_receipts, stg_transactions, fact_transactions
WITH outcomes AS (
    SELECT created_at, item_price,
           CASE WHEN id IN (SELECT transaction_id FROM fact_transactions) THEN 'kept'
                WHEN id IN (SELECT transaction_id FROM stg_transactions) THEN 'unknown_user'
                WHEN receipt_id NOT IN (SELECT id FROM raw_receipts) THEN 'no_receipt'
                WHEN receipt_id NOT IN (SELECT receipt_id FROM stg_receipts) THEN 'not_completed'
                WHEN is_deposit THEN 'deposit'
                WHEN category IS NULL OR granular_category IS NULL THEN 'no_category'
                ELSE 'excluded_category' END AS outcome
    FROM raw_transactions
)
SELECT strftime(created_at, '%Y-%m') AS upload_month, outcome, count(*) AS line_count,
       ifnull(sum(item_price::DECIMAL(18, 6)), 0)::DOUBLE AS total_spend
FROM outcomes
GROUP BY ALL
