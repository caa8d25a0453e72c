-- uses: unmatched_brands, brand_match_candidates
SELECT input_brand, ifnull(master_brand, '') AS matched_brand,
       ifnull(round(best.similarity, 4), 0) AS similarity,
       (best.similarity >= 0.95) IS TRUE AS is_confident,
       is_private_label IS TRUE AS is_private_label,
       ifnull(retailer_owner, '') AS retailer_owner, ifnull(manufacturer, '') AS manufacturer
FROM unmatched_brands
LEFT JOIN (FROM brand_match_candidates WHERE rank_no = 1) AS best USING (input_brand)
LEFT JOIN brand_master USING (master_brand)
