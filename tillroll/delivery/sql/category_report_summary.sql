-- uses: mart_category_performance, category_report_rankings
WITH leaders AS (
    SELECT parent_category, year_month,
           max(entry_name) FILTER (list_kind = 'brand') AS top_brand,
           max(entry_name) FILTER (list_kind = 'store') AS top_store
    FROM category_report_rankings
    WHERE rank_no = 1
    GROUP BY ALL
)
SELECT parent_category, year_month,
       ifnull(sum(total_spend::DECIMAL(18, 2)), 0)::DOUBLE AS total_spend,
       count(DISTINCT brand_name) AS unique_brands, count(DISTINCT store_name) AS unique_stores,
       mean(penetration_pct) AS avg_penetration, top_brand, top_store
FROM mart_category_performance JOIN leaders USING (parent_category, year_month)
GROUP BY ALL
