SELECT DISTINCT store_name, ifnull(chain.retailer_group, 'Unknown') AS retailer_group,
       if(chain.retailer_group IS NULL, 'Unknown', store_type) AS store_type,
       if(chain.retailer_group IS NULL, false, is_discounter) AS is_discounter,
       chain.retailer_group IS NULL AS needs_review
FROM raw_receipts LEFT JOIN store_lookup AS chain USING (store_name)
WHERE store_name <> ''
