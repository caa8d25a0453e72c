-- uses: purchases, monthly_panel_size
WITH lines AS (
    SELECT *, sum(spend) OVER (PARTITION BY year_month, parent_category) AS market_spend
    FROM purchases JOIN monthly_panel_size USING (year_month)
)
SELECT year_month, parent_category, manufacturer, count(DISTINCT brand_name) AS brand_count,
       count(DISTINCT user_key) AS unique_buyers,
       100 * unique_buyers / panel_size AS penetration_pct, sum(spend)::DOUBLE AS total_spend,
       100 * total_spend / nullif(market_spend, 0) AS share_pct
FROM lines
WHERE manufacturer <> ''
GROUP BY 1, 2, 3, panel_size, market_spend
