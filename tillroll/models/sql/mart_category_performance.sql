-- uses: purchases, monthly_panel_size
WITH lines AS (
    SELECT *, sum(spend) FILTER (year_month IS NOT NULL)
                  OVER (PARTITION BY year_month, granular_category) AS market_spend
    FROM purchases LEFT JOIN monthly_panel_size USING (year_month)
)
-- A quotient is made a decimal before it is rounded, so that an exact half is rounded up.
SELECT year_month, granular_category, parent_category, group_name,
       store_name, retailer_group, store_type, is_discounter,
       brand_name, is_private_label, brand_retailer_owner, manufacturer,
       count(DISTINCT user_key) AS unique_buyers, panel_size,
       round((100 * unique_buyers / panel_size)::DECIMAL(30, 10), 2)::DOUBLE AS penetration_pct,
       round((count(DISTINCT receipt_id) / unique_buyers)::DECIMAL(30, 10), 2)::DOUBLE
           AS purchase_frequency,
       round((sum(spend) / unique_buyers)::DECIMAL(30, 10), 2)::DOUBLE AS avg_spend_per_buyer,
       round(sum(spend), 2)::DOUBLE AS total_spend,
       sum(quantity)::BIGINT AS total_units,
       round(favg(unit_price)::DECIMAL(30, 10), 2)::DOUBLE AS avg_unit_price,
       round(favg(price_per_unit_measure)::DECIMAL(30, 10), 2)::DOUBLE
           AS avg_price_per_unit_measure,
       round((100 * sum(spend) / nullif(market_spend, 0))::DECIMAL(30, 10), 2)::DOUBLE
           AS category_share_pct,
       round((100 * ifnull(sum(spend) FILTER (is_premium), 0)
              / nullif(sum(spend), 0))::DECIMAL(30, 10), 2)::DOUBLE AS premium_spend_pct,
       round((100 * ifnull(sum(spend) FILTER (is_discount), 0)
              / nullif(sum(spend), 0))::DECIMAL(30, 10), 2)::DOUBLE AS discount_pct,
       round(favg(health_score)::DECIMAL(30, 10), 1)::DOUBLE AS avg_health_score,
       count(*) AS total_transactions
FROM lines
WHERE brand_name <> ''
GROUP BY 1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12, panel_size, market_spend
