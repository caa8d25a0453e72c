-- uses: purchases
SELECT year_month, parent_category, retailer_group, sum(spend)::DOUBLE AS total_spend,
       count(DISTINCT user_key) AS unique_buyers,
       ifnull(sum(spend) FILTER (is_private_label), 0)::DOUBLE AS private_label_spend,
       count(DISTINCT user_key) FILTER (is_private_label) AS private_label_buyers,
       100 * private_label_spend / nullif(total_spend, 0) AS private_label_share_pct,
       mean(unit_price) FILTER (unit_price > 0 AND is_private_label)
           / mean(unit_price) FILTER (unit_price > 0 AND NOT is_private_label) AS price_ratio
FROM purchases
WHERE year_month IS NOT NULL AND retailer_group IS NOT NULL
GROUP BY 1, 2, 3
