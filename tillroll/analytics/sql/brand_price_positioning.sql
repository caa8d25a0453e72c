-- uses: purchases
WITH observations AS (
    SELECT year_month, granular_category, lower(unit_of_measure) AS unit, brand_name,
           price_per_unit_measure AS price,
           median(price) OVER (PARTITION BY year_month, granular_category, unit) AS category_price
    FROM purchases
    WHERE year_month IS NOT NULL AND price > 0 AND unit <> ''
)
SELECT year_month, granular_category, unit AS unit_of_measure, brand_name,
       count(*) AS observation_count, median(price) AS brand_price, category_price,
       100 * brand_price / category_price AS price_index
FROM observations
WHERE brand_name <> ''
GROUP BY 1, 2, 3, 4, category_price
HAVING observation_count >= 3
