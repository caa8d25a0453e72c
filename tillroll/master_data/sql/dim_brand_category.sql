-- uses: load_lookup_files, fact_transactions, dim_category
WITH listed AS (
    SELECT DISTINCT field_1 AS master_brand, field_2 AS granular_category, true AS on_list
    FROM load_lookup_files
    WHERE file_name = 'brand_categories.csv'
), bought AS (
    SELECT brand_name AS master_brand, granular_category, count(*) AS lines
    FROM fact_transactions
    GROUP BY ALL
)
SELECT master_brand, granular_category,
       md5(to_json([master_brand, granular_category])::VARCHAR) AS brand_category_key,
       parent_category, group_name, ifnull(manufacturer, '') AS manufacturer,
       ifnull(retailer_owner, '') AS retailer_owner, is_private_label IS TRUE AS is_private_label,
       on_list IS TRUE AS is_listed, ifnull(lines, 0) AS line_count
FROM (FROM listed FULL JOIN bought USING (master_brand, granular_category))
JOIN brand_master USING (master_brand)
JOIN dim_category USING (granular_category)
