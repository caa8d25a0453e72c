-- uses: match_new_brands
SELECT input_brand, matched_brand, similarity FROM match_new_brands WHERE NOT is_confident
