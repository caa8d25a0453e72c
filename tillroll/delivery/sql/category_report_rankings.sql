-- uses: mart_category_performance
WITH entries AS (
    SELECT parent_category, year_month, unnest(['brand', 'store']) AS list_kind,
           unnest([brand_name, store_name]) AS entry_name,
           ifnull(total_spend, 0)::DECIMAL(18, 2) AS spend
    FROM mart_category_performance
)
SELECT parent_category, year_month, list_kind,
       row_number() OVER (
           PARTITION BY parent_category, year_month, list_kind ORDER BY sum(spend) DESC, entry_name
       )::INT AS rank_no,
       entry_name, sum(spend)::DOUBLE AS total_spend
FROM entries
WHERE year_month IS NOT NULL AND entry_name IS NOT NULL
GROUP BY parent_category, year_month, list_kind, entry_name
QUALIFY rank_no <= 10
