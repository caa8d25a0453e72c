-- uses: purchases
SELECT year_month, brand_name, normalized_name, store_name, count(*) AS observation_count,
       count(*) OVER product AS store_count, median(unit_price) AS median_unit_price,
       min(median(unit_price)) OVER product AS lowest_price,
       100 * median_unit_price / lowest_price AS price_index
FROM purchases
WHERE year_month IS NOT NULL AND unit_price > 0
  AND brand_name <> '' AND normalized_name <> '' AND store_name <> ''
GROUP BY 1, 2, 3, 4
WINDOW product AS (PARTITION BY year_month, brand_name, normalized_name)
QUALIFY store_count >= 2
