-- uses: category_auto_confirm, dim_category, stg_transactions
SELECT transaction_id, normalized_name, line.granular_category AS extracted_category,
       ifnull(lookup.granular_category, line.granular_category) AS granular_category,
       ifnull(lookup.parent_category, line.parent_category) AS parent_category,
       if(lookup.status IS NULL, 'extracted', 'lookup') AS category_source,
       (lookup.granular_category <> line.granular_category) IS TRUE AS is_changed
FROM stg_transactions AS line
LEFT JOIN (FROM category_auto_confirm JOIN dim_category USING (granular_category)) AS lookup
    USING (normalized_name)
