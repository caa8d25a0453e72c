-- uses: purchases
SELECT year_month, count(DISTINCT user_key) AS active_panelists,
       count(DISTINCT receipt_id) AS total_receipts, count(*) AS total_items,
       sum(spend)::DOUBLE AS total_spend, count(DISTINCT store_name) AS distinct_stores,
       count(DISTINCT retailer_group) AS distinct_retailer_groups,
       count(DISTINCT granular_category) AS distinct_granular_categories,
       count(DISTINCT parent_category) AS distinct_parent_categories,
       count(DISTINCT brand_name) AS distinct_brands,
       round((total_receipts / active_panelists)::DECIMAL(30, 10), 1)::DOUBLE
           AS avg_receipts_per_panelist,
       round((total_items / active_panelists)::DECIMAL(30, 10), 1)::DOUBLE
           AS avg_items_per_panelist,
       round((sum(spend) / active_panelists)::DECIMAL(30, 10), 2)::DOUBLE AS avg_spend_per_panelist,
       round((100 * count(nullif(brand_name, '')) / total_items)::DECIMAL(30, 10), 1)::DOUBLE
           AS brand_fill_rate_pct,
       round((100 * count(health_score) / total_items)::DECIMAL(30, 10), 1)::DOUBLE
           AS health_score_fill_rate_pct,
       round((100 * count(price_per_unit_measure) / total_items)::DECIMAL(30, 10), 1)::DOUBLE
           AS price_per_unit_fill_rate_pct
FROM purchases
GROUP BY year_month
