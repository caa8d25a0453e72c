-- uses: purchases, rolling_reference_prices
WITH judged AS (
    SELECT line.*, median_unit_price,
           unit_price::DECIMAL(18, 6) <= 0.8 * median_unit_price::DECIMAL(18, 6) AS promo
    FROM purchases AS line JOIN rolling_reference_prices AS baseline
        ON as_of_date = last_day(date_key) AND baseline.brand_name = line.brand_name
       AND baseline.granular_category = line.granular_category
       AND baseline.store_name IS NOT DISTINCT FROM line.store_name
    WHERE unit_price > 0
)
SELECT year_month, granular_category, store_name, brand_name, count(*) AS judged_lines,
       count(*) FILTER (promo) AS promo_lines,
       count(DISTINCT user_key) FILTER (promo) AS promo_buyers,
       100 * ifnull(sum(spend) FILTER (promo), 0) / nullif(sum(spend), 0) AS promo_spend_pct,
       mean(100 * (1 - unit_price / median_unit_price)) FILTER (promo) AS avg_depth_pct,
       mean(quantity) FILTER (promo) / nullif(mean(quantity) FILTER (NOT promo), 0) AS unit_lift
FROM judged
GROUP BY ALL
