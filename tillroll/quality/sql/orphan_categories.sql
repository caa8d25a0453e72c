-- uses: purchases
SELECT granular_category, count(*) AS orphan_transactions
FROM purchases
WHERE group_name IS NULL
GROUP BY ALL
