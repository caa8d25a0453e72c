-- uses: fact_transactions
WITH activity AS (
    SELECT DISTINCT user_key, date_trunc('month', date_key) AS month,
           min(month) OVER (PARTITION BY user_key) AS cohort
    FROM fact_transactions
    WHERE date_key BETWEEN DATE '2024-01-01' AND DATE '2026-03-31'
), ages AS (
    SELECT cohort, unnest(range(datediff('month', cohort, DATE '2026-04-01')))::INT AS months_since
    FROM (SELECT DISTINCT cohort FROM activity)
)
SELECT strftime(cohort, '%Y-%m') AS cohort_month, months_since,
       count(DISTINCT user_key) AS cohort_size,
       count(*) FILTER (datediff('month', cohort, month) = months_since) AS active_panelists,
       100 * active_panelists / cohort_size AS retention_pct
FROM ages JOIN activity USING (cohort)
GROUP BY 1, 2
