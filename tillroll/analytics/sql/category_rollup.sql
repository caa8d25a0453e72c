-- uses: purchases, monthly_panel_size
SELECT year_month,
       CASE grouping(group_name, parent_category, granular_category)
           WHEN 7 THEN 'total' WHEN 3 THEN 'group' WHEN 1 THEN 'parent' ELSE 'granular'
       END AS category_level,
       if(grouping(retailer_group) = 1, 'all', 'retailer') AS store_level,
       group_name, parent_category, granular_category, retailer_group,
       count(DISTINCT user_key) AS unique_buyers, count(DISTINCT receipt_id) AS total_trips,
       sum(spend)::DOUBLE AS total_spend, 100 * unique_buyers / panel_size AS penetration_pct
FROM purchases JOIN monthly_panel_size USING (year_month)
GROUP BY year_month, panel_size, ROLLUP (group_name, parent_category, granular_category),
         ROLLUP (retailer_group)
