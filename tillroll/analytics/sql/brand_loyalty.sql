-- uses: purchases
WITH shoppers AS (
    SELECT granular_category, user_key, sum(spend) AS category_spend,
           count(DISTINCT nullif(brand_name, '')) AS brands
    FROM purchases
    GROUP BY ALL
), brand_buyers AS (
    SELECT granular_category, brand_name, user_key, sum(spend) AS brand_spend,
           count(DISTINCT date_key) AS days
    FROM purchases
    WHERE brand_name <> ''
    GROUP BY ALL
)
SELECT granular_category, brand_name, count(*) AS unique_buyers,
       count(*) FILTER (days >= 2) AS repeat_buyers,
       100 * repeat_buyers / unique_buyers AS repeat_rate_pct,
       count(*) FILTER (brands = 1) AS sole_buyers, sum(brand_spend)::DOUBLE AS total_spend,
       sum(category_spend)::DOUBLE AS buyer_category_spend,
       100 * total_spend / nullif(buyer_category_spend, 0) AS loyalty_pct
FROM brand_buyers JOIN shoppers USING (granular_category, user_key)
GROUP BY 1, 2
