-- What each delivered report says, without its file name and its page.
-- uses: category_report_summary, category_report_rankings, load_lookup_files
WITH leaders AS (
    SELECT parent_category, year_month,
           ifnull(list(entry_name ORDER BY rank_no) FILTER (list_kind = 'brand'), []) AS top_brands,
           ifnull(list(entry_name ORDER BY rank_no) FILTER (list_kind = 'store'), []) AS top_stores
    FROM category_report_rankings
    GROUP BY ALL
)
SELECT DISTINCT field_1 AS client_name, parent_category, year_month, total_spend, unique_brands,
       unique_stores, avg_penetration, top_brands, top_stores
FROM category_report_summary
JOIN leaders USING (parent_category, year_month)
JOIN load_lookup_files
  ON (field_2 IS NULL OR list_contains(string_split(field_2, '|'), parent_category))
 AND (field_4 IS NULL OR list_contains(string_split(field_4, '|'), year_month))
WHERE file_name = 'subscriptions.csv' AND field_1 IS NOT NULL
