-- uses: category_auto_confirm, stg_transactions
WITH readings AS (
    SELECT normalized_name, granular_category, count(*) AS lines, min(receipt_id) AS receipt_id
    FROM stg_transactions
    SEMI JOIN (FROM category_auto_confirm WHERE status = 'conflict') USING (normalized_name)
    WHERE granular_category <> ''
    GROUP BY ALL
), ordered AS (
    SELECT normalized_name, list(readings ORDER BY lines DESC, granular_category) AS best
    FROM readings
    GROUP BY normalized_name
)
SELECT normalized_name, best[1].granular_category AS category_1, best[1].lines AS count_1,
       best[2].granular_category AS category_2, best[2].lines AS count_2,
       len(best) AS category_count, best[2].receipt_id AS example_receipt_id
FROM ordered
