-- uses: fact_transactions
SELECT brand_name, store_name, granular_category,
       quantile_cont(unit_price, 0.5) AS median_unit_price, mean(unit_price) AS avg_unit_price,
       stddev_samp(unit_price) AS stddev_unit_price,
       min(unit_price) AS min_unit_price, max(unit_price) AS max_unit_price,
       count(*) AS observation_count,
       quantile_cont(price_per_unit_measure, 0.5) AS median_price_per_unit_measure,
       mean(price_per_unit_measure) AS avg_price_per_unit_measure
FROM fact_transactions
WHERE brand_name <> '' AND unit_price > 0 AND date_key >= DATE '2026-03-31' - 90
GROUP BY ALL
HAVING observation_count >= 3
