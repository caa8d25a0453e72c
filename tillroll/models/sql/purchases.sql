-- The fact with its month, its exact price and the attributes of store, brand and category.
-- uses: fact_transactions, dim_category
SELECT fact.*, item_price::DECIMAL(18, 6) AS spend,
       if(year(date_key) BETWEEN 2024 AND 2030, strftime(date_key, '%Y-%m'), NULL) AS year_month,
       retailer_group, store_type, is_discounter, group_name,
       if(brand_name <> '', is_private_label IS TRUE, NULL) AS is_private_label,
       if(brand_name <> '', ifnull(retailer_owner, ''), NULL) AS brand_retailer_owner,
       if(brand_name <> '', ifnull(manufacturer, ''), NULL) AS manufacturer
FROM fact_transactions AS fact
LEFT JOIN store_lookup USING (store_name)
LEFT JOIN dim_category USING (granular_category)
LEFT JOIN brand_master ON master_brand = brand_name
