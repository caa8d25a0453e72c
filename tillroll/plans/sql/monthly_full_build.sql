-- uses: run_data_tests, transactions_enriched, monthly_panel_size, purchase_frequency
-- uses: reference_prices
WITH models (model_name, layer, row_count) AS (
    SELECT 'stg_transactions', 'staging', count(*) FROM stg_transactions
    UNION ALL SELECT 'stg_receipts', 'staging', count(*) FROM stg_receipts
    UNION ALL SELECT 'stg_users', 'staging', count(*) FROM stg_users
    UNION ALL SELECT 'stg_feed_brands', 'staging', count(*) FROM stg_feed_brands
    UNION ALL SELECT 'stg_store_locations', 'staging', count(*) FROM stg_store_locations
    UNION ALL SELECT 'dim_time', 'dimensions', count(*) FROM dim_time
    UNION ALL SELECT 'dim_store', 'dimensions', count(*) FROM dim_store
    UNION ALL SELECT 'dim_brand', 'dimensions', count(*) FROM dim_brand
    UNION ALL SELECT 'dim_category', 'dimensions', count(*) FROM dim_category
    UNION ALL SELECT 'dim_user', 'dimensions', count(*) FROM dim_user
    UNION ALL SELECT 'fact_transactions', 'facts', count(*) FROM fact_transactions
    UNION ALL SELECT 'transactions_enriched', 'intermediate', count(*) FROM transactions_enriched
    UNION ALL SELECT 'monthly_panel_size', 'intermediate', count(*) FROM monthly_panel_size
    UNION ALL SELECT 'purchase_frequency', 'intermediate', count(*) FROM purchase_frequency
    UNION ALL SELECT 'reference_prices', 'intermediate', count(*) FROM reference_prices
    UNION ALL SELECT 'mart_category_performance', 'marts', count(*) FROM mart_category_performance
    UNION ALL SELECT 'mart_daily_category_store', 'marts', count(*) FROM mart_daily_category_store
    UNION ALL SELECT 'mart_panel_summary', 'marts', count(*) FROM mart_panel_summary
)
SELECT model_name, layer, layer <> 'staging' AND model_name <> 'transactions_enriched' AS is_stored,
       row_count, count(*) FILTER (NOT passed) AS failed_tests
FROM models LEFT JOIN run_data_tests USING (model_name)
GROUP BY model_name, layer, row_count
