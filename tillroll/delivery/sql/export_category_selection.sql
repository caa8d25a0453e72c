-- Without lists to select by, the selection is the whole mart.
-- uses: mart_category_performance
SELECT * FROM mart_category_performance
