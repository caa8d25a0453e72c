-- uses: mart_category_performance, load_lookup_files
SELECT DISTINCT field_1 AS client_name, mart.*
FROM mart_category_performance AS mart
JOIN load_lookup_files
  ON (field_2 IS NULL OR list_contains(string_split(field_2, '|'), parent_category))
 AND (field_3 IS NULL OR list_contains(string_split(field_3, '|'), store_name))
 AND (field_4 IS NULL OR list_contains(string_split(field_4, '|'), year_month))
WHERE file_name = 'subscriptions.csv' AND field_1 IS NOT NULL
