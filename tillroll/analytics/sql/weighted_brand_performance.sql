-- uses: purchases, panel_weights
WITH per_user AS (
    SELECT year_month, parent_category, brand_name, weights.panel_weight AS weight,
           grouping(parent_category, brand_name) AS level, ifnull(sum(spend), 0)::DOUBLE AS spend
    FROM purchases JOIN panel_weights AS weights USING (user_key)
    WHERE year_month IS NOT NULL
    GROUP BY year_month, user_key, weight, ROLLUP (parent_category, brand_name)
), totals AS (
    SELECT year_month, parent_category, brand_name, level, count(*) AS users,
           sum(weight) AS weights, sum(weight * spend) AS spend
    FROM per_user
    GROUP BY ALL
)
SELECT year_month, brand.parent_category, brand.brand_name, brand.users AS unique_buyers,
       brand.weights AS weighted_buyers, panel.weights AS weighted_panel,
       100 * brand.weights / panel.weights AS weighted_penetration_pct,
       brand.spend AS weighted_spend,
       100 * brand.spend / nullif(market.spend, 0) AS weighted_share_pct
FROM totals AS brand
JOIN totals AS market USING (year_month, parent_category)
JOIN totals AS panel USING (year_month)
WHERE brand.brand_name <> '' AND market.level = 1 AND panel.level = 3
