-- uses: purchases
WITH lines AS (
    SELECT *, (created_at >= last_day(date_key) + INTERVAL 28 HOURS) IS TRUE AS late
    FROM purchases
    WHERE date_key BETWEEN DATE '2024-01-01' AND DATE '2026-03-31'
)
SELECT year_month, parent_category, count(*) FILTER (late) AS late_lines,
       count(DISTINCT user_key) FILTER (NOT late) AS published_buyers,
       count(DISTINCT user_key) AS final_buyers,
       ifnull(sum(spend) FILTER (NOT late), 0)::DOUBLE AS published_spend,
       ifnull(sum(spend), 0)::DOUBLE AS final_spend,
       100 * (final_spend - published_spend) / nullif(published_spend, 0) AS restated_pct
FROM lines
GROUP BY year_month, parent_category
