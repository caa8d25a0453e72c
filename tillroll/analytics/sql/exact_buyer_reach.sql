-- uses: purchases
WITH lines AS (
    SELECT unnest(['month', 'quarter', 'all']) AS period_kind,
           unnest([year_month, year(date_key) || '-Q' || quarter(date_key), 'all']) AS period_name,
           brand_name, user_key
    FROM purchases
    WHERE year_month IS NOT NULL
), panels AS (
    SELECT period_kind, period_name, count(DISTINCT user_key) AS panel_size FROM lines GROUP BY ALL
)
SELECT period_kind, period_name, brand_name, count(DISTINCT user_key) AS unique_buyers, panel_size,
       100 * unique_buyers / panel_size AS penetration_pct
FROM lines JOIN panels USING (period_kind, period_name)
WHERE brand_name <> ''
GROUP BY 1, 2, 3, panel_size
