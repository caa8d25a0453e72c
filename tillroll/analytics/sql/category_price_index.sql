-- uses: fact_transactions
WITH prices AS (
    SELECT parent_category, brand_name, normalized_name, store_name,
           date_trunc('month', date_key) AS month, median(unit_price) AS price
    FROM fact_transactions
    WHERE date_key BETWEEN DATE '2024-01-01' AND DATE '2026-03-31' AND unit_price > 0
      AND brand_name <> '' AND normalized_name <> '' AND store_name <> ''
    GROUP BY ALL
), earlier AS (
    SELECT * REPLACE (month + INTERVAL 1 MONTH AS month) FROM prices
), months AS (
    SELECT parent_category, strftime(month, '%Y-%m') AS year_month, count(*) AS item_count,
           count(earlier.price) AS matched_items,
           geomean(prices.price / earlier.price) AS month_ratio
    FROM prices
    LEFT JOIN earlier USING (parent_category, brand_name, normalized_name, store_name, month)
    GROUP BY ALL
)
SELECT *,
       100 * product(ifnull(month_ratio, 1)) OVER (PARTITION BY parent_category ORDER BY year_month)
           AS price_index
FROM months
