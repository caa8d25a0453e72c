-- uses: fact_transactions
SELECT brand_name, store_name, granular_category, count(*) AS observation_count,
       quantile_cont(unit_price, 0.1) AS p10_unit_price,
       quantile_cont(unit_price, 0.5) AS p50_unit_price,
       quantile_cont(unit_price, 0.9) AS p90_unit_price
FROM fact_transactions
WHERE brand_name <> '' AND unit_price > 0 AND date_key >= DATE '2026-03-31' - 90
GROUP BY ALL
HAVING observation_count >= 3
