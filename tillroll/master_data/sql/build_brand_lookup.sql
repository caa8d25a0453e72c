-- uses: ingest_product_feed
WITH names AS (
    SELECT normalized_brand AS brand_name FROM raw_transactions
    UNION SELECT primary_brand FROM ingest_product_feed
)
SELECT brand_name, count(master_brand) > 0 AS is_private_label,
       ifnull(arg_min(retailer_owner, master_brand), '') AS retailer_owner, '' AS manufacturer
FROM names
LEFT JOIN brand_master ON lower(master_brand) = lower(brand_name) AND retailer_owner <> ''
WHERE brand_name <> ''
GROUP BY brand_name
