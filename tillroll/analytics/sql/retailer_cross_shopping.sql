-- uses: purchases
WITH visits AS (
    SELECT year_month, user_key, retailer_group, sum(spend) AS spend,
           sum(sum(spend)) OVER (PARTITION BY year_month, user_key) AS wallet
    FROM purchases
    WHERE year_month IS NOT NULL AND retailer_group IS NOT NULL
    GROUP BY 1, 2, 3
), retailers AS (
    SELECT year_month, retailer_group, count(*) AS retailer_shoppers, sum(wallet) AS wallets
    FROM visits
    GROUP BY ALL
)
SELECT year_month, own.retailer_group, other.retailer_group AS other_group, retailer_shoppers,
       count(*) AS shared_shoppers, 100 * shared_shoppers / retailer_shoppers AS overlap_pct,
       sum(other.spend)::DOUBLE AS spend_at_other,
       100 * spend_at_other / nullif(wallets, 0) AS wallet_pct
FROM visits AS own
JOIN retailers USING (year_month, retailer_group)
JOIN visits AS other USING (year_month, user_key)
GROUP BY 1, 2, 3, 4, wallets
