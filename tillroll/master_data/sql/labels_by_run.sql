-- uses: stg_transactions, resolve_brands, match_new_brands, merge_confident_aliases
-- uses: category_auto_confirm, dim_category
-- Each line's label in its own run, and in a fourth that knows all that the three have learned.
WITH arrivals AS (
    SELECT id AS transaction_id, normalized_brand AS input_brand,
           CASE WHEN created_at >= DATE '2026-03-01' THEN 3
                WHEN created_at >= DATE '2026-02-01' THEN 2 ELSE 1 END AS own_run_no
    FROM raw_transactions
), labellings AS (
    SELECT transaction_id, input_brand, unnest([own_run_no, 4]) AS run_no FROM arrivals
), earlier_arrivals AS (
    SELECT transaction_id, input_brand, unnest(range(own_run_no + 1, 5)) AS run_no FROM arrivals
), learned_aliases AS (
    SELECT run_no, regexp_replace(alias_string, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS folded,
           min(master_brand) AS learned_brand
    FROM earlier_arrivals
    JOIN match_new_brands USING (input_brand)
    JOIN merge_confident_aliases
      ON master_brand = matched_brand AND alias_string = trim(lower(input_brand), ' ')
    WHERE is_confident AND origin = 'auto'
    GROUP BY ALL
), product_entries AS (
    SELECT unnest([1, 2, 3, 4]) AS run_no, normalized_name, granular_category, 'file' AS origin
    FROM category_auto_confirm
    WHERE status = 'known'
    UNION
    SELECT unnest(range(run_no, 5)), normalized_name, min(granular_category), 'learned'
    FROM stg_transactions JOIN earlier_arrivals USING (transaction_id)
    ANTI JOIN (FROM category_auto_confirm WHERE status = 'known') USING (normalized_name)
    WHERE normalized_name <> '' AND granular_category <> ''
    GROUP BY run_no, normalized_name
    HAVING count(*) >= 3 AND count(DISTINCT granular_category) = 1
)
SELECT transaction_id, labellings.run_no,
       CASE WHEN brands.resolved_by IN ('vector', 'unresolved') THEN learned_brand
            ELSE master_brand END AS master_brand,
       CASE WHEN brands.resolved_by IN ('vector', 'unresolved')
            THEN if(learned_brand IS NULL, 'unresolved', 'learned')
            ELSE brands.resolved_by END AS resolved_by,
       ifnull(entry.granular_category, line.granular_category) AS granular_category,
       ifnull(entry.parent_category, line.parent_category) AS parent_category,
       ifnull(entry.origin, 'extracted') AS category_source
FROM stg_transactions AS line
JOIN labellings USING (transaction_id)
LEFT JOIN resolve_brands AS brands USING (input_brand)
LEFT JOIN (FROM product_entries JOIN dim_category USING (granular_category)) AS entry
    USING (run_no, normalized_name)
LEFT JOIN learned_aliases
  ON learned_aliases.run_no = labellings.run_no
 AND folded = regexp_replace(lower(input_brand), '^[\s\pZ]+|[\s\pZ]+$', '', 'g')
