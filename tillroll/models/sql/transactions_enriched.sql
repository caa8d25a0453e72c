-- uses: purchases, dim_time
SELECT transaction_id, date_key, receipt_id, user_key, item_price, quantity, unit_price,
       price_per_unit_measure, health_score, is_premium, is_discount, panel_weight,
       dim_time.year_month, year, month_number, month_name, quarter_number, week_of_year,
       is_weekend, is_holiday, store_name, retailer_group, store_type, is_discounter,
       brand_name, is_private_label, brand_retailer_owner, manufacturer,
       granular_category, parent_category, group_name
FROM purchases LEFT JOIN dim_time USING (date_key)
