-- uses: unmatched_brands, build_brand_index
WITH probes AS (
    SELECT DISTINCT ON (brand_text) brand_text AS input_brand, embedding::DOUBLE[] AS vector
    FROM brand_vectors
    WHERE brand_text IN (SELECT input_brand FROM unmatched_brands) AND len(embedding) = 384
      AND len([x FOR x IN embedding IF isfinite(x)]) = 384
      AND len([x FOR x IN embedding IF x <> 0]) > 0
), scored AS (
    SELECT input_brand, master_brand, entry_kind, entry_text,
           list_cosine_similarity(vector, embedding) AS similarity
    FROM probes, build_brand_index
)
SELECT input_brand,
       row_number() OVER (
           PARTITION BY input_brand
           ORDER BY round(similarity, 13) DESC, master_brand, entry_kind, entry_text
       )::INT AS rank_no,
       master_brand, entry_kind, entry_text, similarity
FROM scored
QUALIFY rank_no <= 3
