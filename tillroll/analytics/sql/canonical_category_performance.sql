-- uses: purchases, category_override, resolve_brands, monthly_panel_size
WITH lines AS (
    SELECT year_month, fixed.granular_category, purchases.store_name, user_key, spend,
           purchases.quantity, panel_size,
           if(resolved_by = 'unresolved', purchases.brand_name, master_brand) AS brand_name,
           sum(spend) OVER (PARTITION BY year_month, fixed.granular_category) AS market_spend
    FROM purchases
    JOIN monthly_panel_size USING (year_month)
    JOIN category_override AS fixed USING (transaction_id)
    JOIN raw_transactions ON id = transaction_id
    LEFT JOIN resolve_brands ON input_brand = normalized_brand
)
SELECT year_month, granular_category, store_name, brand_name,
       count(DISTINCT user_key) AS unique_buyers,
       100 * unique_buyers / panel_size AS penetration_pct,
       sum(spend)::DOUBLE AS total_spend, sum(quantity)::BIGINT AS total_units,
       100 * total_spend / nullif(market_spend, 0) AS category_share_pct
FROM lines
WHERE brand_name <> ''
GROUP BY 1, 2, 3, 4, panel_size, market_spend
