-- uses: store_failing_lines, purchases, export_category_performance
SELECT client_name, test,
       count(DISTINCT [cell.year_month, cell.granular_category, cell.parent_category,
                       cell.store_name, cell.brand_name]) AS cells,
       count(*) AS lines, ifnull(sum(line.spend), 0)::DOUBLE AS spend
FROM store_failing_lines
JOIN purchases AS line USING (transaction_id)
JOIN export_category_performance AS cell
  ON cell.brand_name = line.brand_name
 AND cell.year_month IS NOT DISTINCT FROM line.year_month
 AND cell.granular_category IS NOT DISTINCT FROM line.granular_category
 AND cell.parent_category IS NOT DISTINCT FROM line.parent_category
 AND cell.store_name IS NOT DISTINCT FROM line.store_name
GROUP BY client_name, test
