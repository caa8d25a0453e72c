-- uses: stg_transactions
SELECT transaction_id, transaction_date AS date_key, store_name, normalized_brand AS brand_name,
       granular_category, parent_category, md5(user_id) AS user_key, receipt_id, item_price,
       quantity, unit_price, price_per_unit_measure, health_score, weight_or_volume,
       unit_of_measure, is_premium, is_discount, item_name, normalized_name,
       1::DOUBLE AS panel_weight, created_at
FROM stg_transactions
WHERE user_id IN (SELECT id FROM raw_users)
