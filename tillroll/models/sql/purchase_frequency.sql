-- uses: purchases
SELECT year_month, granular_category, store_name, brand_name,
       count(DISTINCT user_key) AS unique_buyers,
       count(DISTINCT (user_key, receipt_id)) AS total_trips,
       total_trips / unique_buyers AS avg_trips_per_buyer
FROM purchases
WHERE brand_name <> ''
GROUP BY 1, 2, 3, 4
