-- uses: load_lookup_files, stg_transactions
WITH decided AS (
    SELECT field_1 AS normalized_name, field_2 AS decided_category, field_3 AS decided_by
    FROM load_lookup_files
    WHERE file_name = 'product_categories.csv' AND field_1 IS NOT NULL AND field_2 IS NOT NULL
    QUALIFY line_no = min(line_no) OVER (PARTITION BY field_1)
), sighted AS (
    SELECT normalized_name, count(*) AS sightings, list(DISTINCT granular_category) AS categories
    FROM stg_transactions
    WHERE normalized_name <> '' AND granular_category <> ''
    GROUP BY ALL
)
SELECT normalized_name,
       CASE WHEN decided_category IS NOT NULL THEN 'known'
            WHEN len(categories) > 1 THEN 'conflict'
            WHEN sightings >= 3 THEN 'confirmed'
            ELSE 'new' END AS status,
       if(status = 'confirmed', categories[1], decided_category) AS granular_category,
       if(status = 'confirmed', 'auto', decided_by) AS confirmed_by,
       ifnull(sightings, 0) AS sighting_count, ifnull(len(categories), 0) AS category_count
FROM decided FULL JOIN sighted USING (normalized_name)
