-- uses: purchases
WITH lines AS (
    SELECT *,
           count(DISTINCT user_key) OVER (PARTITION BY year_month, retailer_group)
               AS retailer_shoppers,
           sum(spend) OVER (PARTITION BY year_month, brand_name) AS brand_spend
    FROM purchases
    WHERE year_month IS NOT NULL AND retailer_group IS NOT NULL
)
SELECT year_month, retailer_group, brand_name, count(DISTINCT user_key) AS unique_buyers,
       retailer_shoppers, 100 * unique_buyers / retailer_shoppers AS penetration_pct,
       sum(spend)::DOUBLE AS total_spend,
       100 * total_spend / nullif(brand_spend, 0) AS retailer_share_pct
FROM lines
WHERE brand_name <> ''
GROUP BY 1, 2, 3, retailer_shoppers, brand_spend
