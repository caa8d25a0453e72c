SELECT normalized_brand AS brand_name, count(*) AS transaction_count,
       count(DISTINCT user_id) AS unique_buyers, rank() OVER (ORDER BY count(*) DESC) AS rank_no
FROM raw_transactions
WHERE normalized_brand <> ''
GROUP BY normalized_brand
