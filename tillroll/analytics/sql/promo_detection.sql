-- uses: fact_transactions
SELECT transaction_id, date_key, brand_name, store_name, granular_category, unit_price,
       median(unit_price) OVER price_group AS reference_price,
       100 * (1 - unit_price / reference_price) AS depth_pct, is_discount
FROM fact_transactions
WHERE brand_name <> '' AND unit_price > 0 AND date_key >= DATE '2026-03-31' - 90
WINDOW price_group AS (PARTITION BY brand_name, store_name, granular_category)
QUALIFY count(*) OVER price_group >= 3
    AND unit_price::DECIMAL(18, 6) <= 0.8 * reference_price::DECIMAL(18, 6)
