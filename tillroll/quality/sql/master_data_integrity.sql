-- uses: load_lookup_files
WITH entries AS (
    SELECT 'alias' AS list, master_brand AS subject, alias_string AS detail FROM brand_aliases
    UNION ALL
    SELECT if(file_name = 'brand_categories.csv', 'bridge', 'product'), field_1, field_2
    FROM load_lookup_files
    WHERE outcome = 'loaded' AND file_name IN ('brand_categories.csv', 'product_categories.csv')
), judged AS (
    SELECT *,
           (subject IN (SELECT master_brand FROM brand_master)) IS TRUE AS known_brand,
           (detail IN (SELECT granular_category FROM category_hierarchy)) IS TRUE AS known_category,
           count(*) OVER (PARTITION BY list, subject, if(list = 'product', '', detail)) AS copies,
           count(DISTINCT subject) OVER (PARTITION BY list, detail) AS brands_served
    FROM entries
), findings AS (
    SELECT unnest([if(list <> 'product' AND NOT known_brand, list || '_brand_missing', NULL),
                   if(list <> 'alias' AND NOT known_category, list || '_category_missing', NULL),
                   if(copies > 1, list || '_repeated', NULL),
                   if(list = 'alias' AND detail IS NOT NULL AND brands_served > 1,
                      'alias_ambiguous', NULL)]) AS check_name,
           subject, detail
    FROM judged
    UNION ALL
    SELECT unnest([if(manufacturer <> '' AND retailer_owner <> '', 'both_owners', NULL),
                   if((is_private_label IS TRUE) <> (ifnull(retailer_owner, '') <> ''),
                      'label_flag', NULL),
                   if(embedding_string IS DISTINCT FROM lower(master_brand),
                      'embedding_string', NULL)]),
           master_brand, NULL
    FROM brand_master
)
SELECT check_name, subject, detail, count(*) AS row_count
FROM findings
WHERE check_name IS NOT NULL
GROUP BY ALL
