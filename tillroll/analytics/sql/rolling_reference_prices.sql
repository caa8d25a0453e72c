-- uses: fact_transactions
WITH month_ends AS (
    SELECT last_day(range) AS as_of_date
    FROM range(DATE '2025-01-01', DATE '2026-04-01', INTERVAL 1 MONTH)
)
SELECT as_of_date, brand_name, store_name, granular_category,
       median(unit_price) AS median_unit_price, min(unit_price) AS min_unit_price,
       max(unit_price) AS max_unit_price, count(*) AS observation_count
FROM fact_transactions JOIN month_ends ON date_key BETWEEN as_of_date - 90 AND as_of_date
WHERE brand_name <> '' AND unit_price > 0
GROUP BY ALL
HAVING observation_count >= 3
