WITH submitted AS (
    SELECT master_brand, 'canonical' AS entry_kind, embedding_string AS entry_text, embedding
    FROM brand_master
    UNION ALL SELECT master_brand, 'alias', alias_string, embedding FROM brand_aliases
), usable AS (
    SELECT master_brand, entry_kind, entry_text, min(embedding)::DOUBLE[] AS vector,
           sqrt(list_dot_product(vector, vector)) AS norm
    FROM submitted
    WHERE entry_text IS NOT NULL AND len(embedding) = 384
      AND len([x FOR x IN embedding IF isfinite(x)]) = 384
      AND len([x FOR x IN embedding IF x <> 0]) > 0
    GROUP BY 1, 2, 3
)
SELECT master_brand, entry_kind, entry_text, [x / norm FOR x IN vector] AS embedding,
       is_private_label IS TRUE AS is_private_label,
       ifnull(retailer_owner, '') AS retailer_owner, ifnull(manufacturer, '') AS manufacturer
FROM usable JOIN brand_master USING (master_brand)
