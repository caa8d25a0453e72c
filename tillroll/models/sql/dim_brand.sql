-- uses: stg_transactions, ingest_product_feed
WITH names AS (
    SELECT master_brand AS brand_name FROM brand_master
    UNION SELECT normalized_brand FROM stg_transactions WHERE normalized_brand <> ''
)
SELECT brand_name, is_private_label IS TRUE AS is_private_label,
       ifnull(retailer_owner, '') AS retailer_owner, ifnull(manufacturer, '') AS manufacturer,
       nullif(count(primary_brand), 0) AS off_product_count,
       mode(nutriscore ORDER BY nutriscore) AS typical_nutriscore,
       mode(nova_group ORDER BY nova_group) AS typical_nova_group,
       mode(off_category ORDER BY off_category) AS off_category
FROM names
LEFT JOIN brand_master ON master_brand = brand_name
LEFT JOIN ingest_product_feed ON lower(nullif(primary_brand, '')) = lower(brand_name)
GROUP BY ALL
