-- uses: stg_transactions, stg_receipts, stg_users, stg_feed_brands, stg_store_locations
-- uses: dim_time, dim_store, dim_brand, dim_category, dim_user, fact_transactions
-- uses: mart_category_performance, mart_daily_category_store, mart_panel_summary
WITH expectations (model_name, key_columns, required_columns) AS (
    VALUES
        ('raw_transactions', ['id'], ['user_id', 'receipt_id']),
        ('raw_receipts', ['id'], ['user_id']),
        ('raw_users', ['id', 'firebase_uid'], []),
        ('raw_user_profiles', ['id'], ['user_id']),
        ('stg_transactions', ['transaction_id'],
         ['user_id', 'store_name', 'granular_category', 'item_price']),
        ('stg_receipts', ['receipt_id'], ['user_id', 'store_name']),
        ('stg_users', ['user_id'], []),
        ('stg_feed_brands', ['brand_name'], []),
        ('stg_store_locations', ['osm_id'], []),
        ('dim_time', ['date_key'], []),
        ('dim_store', ['store_name'], ['retailer_group']),
        ('dim_brand', ['brand_name'], []),
        ('dim_category', ['granular_category'], ['parent_category', 'group_name']),
        ('dim_user', ['user_key', 'user_id'], []),
        ('fact_transactions', ['transaction_id'],
         ['date_key', 'store_name', 'granular_category', 'user_key']),
        ('mart_category_performance', [], ['year_month', 'granular_category', 'store_name']),
        ('mart_daily_category_store', [], ['date_key', 'parent_category', 'store_name']),
        ('mart_panel_summary', ['year_month'], [])
), tested_columns AS (
    SELECT model_name, key_columns, unnest(key_columns || required_columns) AS column_name
    FROM expectations
), model_rows (model_name, fields) AS (
    SELECT 'raw_transactions', to_json(model) FROM raw_transactions AS model
    UNION ALL SELECT 'raw_receipts', to_json(model) FROM raw_receipts AS model
    UNION ALL SELECT 'raw_users', to_json(model) FROM raw_users AS model
    UNION ALL SELECT 'raw_user_profiles', to_json(model) FROM raw_user_profiles AS model
    UNION ALL SELECT 'stg_transactions', to_json(model) FROM stg_transactions AS model
    UNION ALL SELECT 'stg_receipts', to_json(model) FROM stg_receipts AS model
    UNION ALL SELECT 'stg_users', to_json(model) FROM stg_users AS model
    UNION ALL SELECT 'stg_feed_brands', to_json(model) FROM stg_feed_brands AS model
    UNION ALL SELECT 'stg_store_locations', to_json(model) FROM stg_store_locations AS model
    UNION ALL SELECT 'dim_time', to_json(model) FROM dim_time AS model
    UNION ALL SELECT 'dim_store', to_json(model) FROM dim_store AS model
    UNION ALL SELECT 'dim_brand', to_json(model) FROM dim_brand AS model
    UNION ALL SELECT 'dim_category', to_json(model) FROM dim_category AS model
    UNION ALL SELECT 'dim_user', to_json(model) FROM dim_user AS model
    UNION ALL SELECT 'fact_transactions', to_json(model) FROM fact_transactions AS model
    UNION ALL SELECT 'mart_category_performance', to_json(model)
    FROM mart_category_performance AS model
    UNION ALL SELECT 'mart_daily_category_store', to_json(model)
    FROM mart_daily_category_store AS model
    UNION ALL SELECT 'mart_panel_summary', to_json(model) FROM mart_panel_summary AS model
), value_counts AS (
    SELECT model_name, column_name, list_contains(key_columns, column_name) AS is_key,
           json_extract_string(fields, column_name) AS value, count(fields) AS copies
    FROM tested_columns LEFT JOIN model_rows USING (model_name)
    GROUP BY ALL
), outcomes (model_name, column_name, test_name, failures) AS (
    SELECT model_name, column_name, 'not_null', sum(if(value IS NULL, copies, 0))::BIGINT
    FROM value_counts
    GROUP BY model_name, column_name
    UNION ALL
    SELECT model_name, column_name, 'unique', count(value) FILTER (copies > 1)
    FROM value_counts
    WHERE is_key
    GROUP BY model_name, column_name
    UNION ALL
    SELECT 'fact_transactions', 'date_key', 'relationships', count(date_key)
    FROM fact_transactions ANTI JOIN dim_time USING (date_key)
    UNION ALL
    SELECT 'fact_transactions', 'date_key', 'no_future_dates', count(*)
    FROM fact_transactions
    WHERE date_key > DATE '2026-03-31'
    UNION ALL
    SELECT 'fact_transactions', 'granular_category', 'category_hierarchy',
           count(DISTINCT granular_category)
    FROM fact_transactions ANTI JOIN dim_category USING (granular_category)
    UNION ALL
    SELECT 'mart_category_performance', 'penetration_pct', 'penetration_bounds', count(*)
    FROM mart_category_performance
    WHERE penetration_pct NOT BETWEEN 0 AND 100
)
SELECT *, failures = 0 AS passed FROM outcomes
