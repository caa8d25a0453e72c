-- uses: ingest_product_feed
SELECT primary_brand AS brand_name, count(*) AS product_count,
       mode(nutriscore ORDER BY nutriscore) AS typical_nutriscore,
       mode(nova_group ORDER BY nova_group) AS typical_nova_group,
       mode(off_category ORDER BY off_category) AS typical_category
FROM ingest_product_feed
WHERE primary_brand <> ''
GROUP BY ALL
