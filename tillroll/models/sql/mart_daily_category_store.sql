-- uses: purchases, dim_time
SELECT date_key, dim_time.year_month, parent_category, group_name, store_name, retailer_group,
       is_discounter, is_weekend, is_holiday, count(DISTINCT user_key) AS unique_buyers,
       sum(spend)::DOUBLE AS total_spend, sum(quantity)::BIGINT AS total_units,
       mean(unit_price) AS avg_unit_price, count(*) AS total_transactions,
       count(DISTINCT receipt_id) AS total_receipts, mean(health_score) AS avg_health_score,
       100 * ifnull(sum(spend) FILTER (is_premium), 0) / nullif(sum(spend), 0) AS premium_spend_pct
FROM purchases LEFT JOIN dim_time USING (date_key)
GROUP BY ALL
