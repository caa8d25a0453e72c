-- uses: fact_transactions
WITH periods AS (
    SELECT range::DATE AS last_month, unnest([3, 12]) AS window_months
    FROM range(DATE '2025-01-01', DATE '2026-04-01', INTERVAL 1 MONTH)
), lines AS (
    SELECT last_month, window_months, brand_name, user_key, receipt_id,
           count(DISTINCT user_key) OVER (PARTITION BY last_month, window_months) AS panel_size
    FROM fact_transactions
    JOIN periods ON datediff('month', date_key, last_month) BETWEEN 0 AND window_months - 1
)
SELECT strftime(last_month, '%Y-%m') AS end_month, window_months, brand_name,
       count(DISTINCT user_key) AS unique_buyers, panel_size,
       100 * unique_buyers / panel_size AS penetration_pct,
       count(DISTINCT receipt_id) / unique_buyers AS purchase_frequency
FROM lines
WHERE brand_name <> ''
GROUP BY 1, 2, 3, panel_size
