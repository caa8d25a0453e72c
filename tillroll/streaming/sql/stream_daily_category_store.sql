-- uses: purchases
SELECT date_key, parent_category, store_name, count(DISTINCT user_key) AS unique_buyers,
       count(DISTINCT receipt_id) AS total_receipts, count(*) AS total_transactions,
       sum(quantity)::BIGINT AS total_units, sum(spend)::DOUBLE AS total_spend
FROM purchases
GROUP BY ALL
