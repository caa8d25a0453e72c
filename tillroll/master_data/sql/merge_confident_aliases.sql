-- uses: unmatched_brands, match_new_brands
WITH pairs AS (
    SELECT master_brand, alias_string, true AS by_hand, 0 AS line_count
    FROM brand_aliases
    WHERE master_brand IS NOT NULL AND alias_string IS NOT NULL
    UNION ALL
    SELECT matched_brand, trim(lower(input_brand), ' ') AS proposed, false, line_count
    FROM match_new_brands JOIN unmatched_brands USING (input_brand)
    WHERE is_confident AND proposed <> lower(matched_brand)
)
SELECT master_brand, alias_string, if(bool_or(by_hand), 'manual', 'auto') AS origin,
       sum(line_count)::BIGINT AS line_count
FROM pairs
GROUP BY ALL
