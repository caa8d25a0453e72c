-- uses: brand_statistics, ignored_brands, match_new_brands
WITH texts AS (
    SELECT brand_name AS input_brand, transaction_count AS line_count,
           regexp_replace(lower(brand_name), '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS folded
    FROM brand_statistics
), spellings AS (
    SELECT 3 AS precedence, 'name' AS rule, master_brand, master_brand AS spelling FROM brand_master
    UNION ALL
    SELECT 4, 'alias', master_brand, alias_string
    FROM brand_aliases SEMI JOIN brand_master USING (master_brand)
), verdicts AS (
    SELECT master_brand AS input_brand, 1 AS precedence, 'exact' AS resolved_by, master_brand
    FROM brand_master
    UNION ALL SELECT input_brand, 2, 'ignored', NULL FROM texts JOIN ignored_brands USING (folded)
    UNION ALL
    SELECT input_brand, precedence, rule, master_brand
    FROM texts
    JOIN spellings ON folded = regexp_replace(lower(spelling), '^[\s\pZ]+|[\s\pZ]+$', '', 'g')
    UNION ALL
    SELECT input_brand, 5, 'vector', matched_brand FROM match_new_brands WHERE is_confident
    UNION ALL SELECT input_brand, 6, 'unresolved', NULL FROM texts
)
SELECT input_brand, master_brand, resolved_by, line_count
FROM texts JOIN verdicts USING (input_brand)
QUALIFY row_number() OVER (PARTITION BY input_brand ORDER BY precedence, master_brand) = 1
