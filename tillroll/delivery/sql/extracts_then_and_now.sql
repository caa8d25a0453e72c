-- uses: export_category_performance
WITH old_lines AS MATERIALIZED (
    FROM raw_transactions WHERE created_at IS NULL OR created_at < DATE '2026-03-01'
), earlier AS (
    WITH raw_transactions AS (FROM old_lines)
    FROM (
        -- insert: export_category_performance
    )
), versions AS (
    SELECT earlier AS cell, false AS is_now FROM earlier
    UNION ALL SELECT later, true FROM export_category_performance AS later
)
SELECT cell.client_name, cell.year_month,
       any_value(cell) FILTER (NOT is_now) AS was, any_value(cell) FILTER (is_now) AS became,
       CASE WHEN was IS NULL THEN 'added' WHEN became IS NULL THEN 'withdrawn'
            WHEN was IS DISTINCT FROM became THEN 'revised' ELSE 'unchanged' END AS change
FROM versions
GROUP BY cell.client_name, cell.year_month, cell.granular_category, cell.parent_category,
         cell.store_name, cell.brand_name
