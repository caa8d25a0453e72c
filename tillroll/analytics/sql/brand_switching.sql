-- uses: purchases
WITH occasions AS (
    SELECT user_key, granular_category, date_key, brand_name
    FROM purchases
    WHERE brand_name <> '' AND date_key BETWEEN DATE '2024-01-01' AND DATE '2026-03-31'
    GROUP BY 1, 2, 3, 4
    QUALIFY row_number() OVER (
        PARTITION BY user_key, granular_category, date_key
        ORDER BY ifnull(sum(spend), 0) DESC, brand_name
    ) = 1
), moves AS (
    SELECT user_key, granular_category, brand_name AS to_brand,
           lag(brand_name) OVER (PARTITION BY user_key, granular_category ORDER BY date_key)
               AS from_brand
    FROM occasions
)
SELECT granular_category, from_brand, to_brand, count(*) AS move_count,
       count(DISTINCT user_key) AS unique_buyers,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY granular_category, from_brand) AS move_pct
FROM moves
WHERE from_brand IS NOT NULL
GROUP BY 1, 2, 3
