-- uses: purchases
SELECT year_month, count(DISTINCT user_key) AS panel_size FROM purchases GROUP BY ALL
