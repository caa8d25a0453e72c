-- uses: stg_transactions, fact_transactions, dim_time, dim_category
WITH staged AS (
    SELECT transaction_id, receipt_id,
           count(transaction_id) OVER (PARTITION BY transaction_id) > 1 AS "transaction_id.unique",
           transaction_id IS NULL AS "transaction_id.not_null",
           user_id IS NULL AS "user_id.not_null",
           store_name IS NULL AS "store_name.not_null",
           granular_category IS NULL AS "granular_category.not_null",
           item_price IS NULL AS "item_price.not_null"
    FROM stg_transactions
), facts AS (
    SELECT transaction_id, receipt_id,
           count(transaction_id) OVER (PARTITION BY transaction_id) > 1 AS "transaction_id.unique",
           transaction_id IS NULL AS "transaction_id.not_null",
           date_key IS NULL AS "date_key.not_null",
           store_name IS NULL AS "store_name.not_null",
           granular_category IS NULL AS "granular_category.not_null",
           user_key IS NULL AS "user_key.not_null",
           date_key NOT IN (SELECT date_key FROM dim_time) AS "date_key.relationships",
           date_key > DATE '2026-03-31' AS "date_key.no_future_dates",
           granular_category IS NOT NULL AND NOT EXISTS (
               FROM dim_category AS known WHERE known.granular_category = fact.granular_category
           ) AS "granular_category.category_hierarchy"
    FROM fact_transactions AS fact
), verdicts AS (
    SELECT 'stg_transactions' AS model, * FROM staged
    UNION ALL BY NAME SELECT 'fact_transactions' AS model, * FROM facts
)
SELECT model || '.' || name AS test, transaction_id, receipt_id
FROM (UNPIVOT verdicts ON COLUMNS('[.]') INTO NAME name VALUE fails)
WHERE fails
