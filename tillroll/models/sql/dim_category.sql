-- uses: non_product_categories
SELECT *
FROM category_hierarchy
WHERE parent_category NOT IN (SELECT unnest(parents) FROM non_product_categories)
  AND granular_category NOT IN (SELECT unnest(granulars) FROM non_product_categories)
