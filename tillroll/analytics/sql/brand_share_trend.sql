-- uses: purchases
WITH shares AS (
    SELECT year_month, (year_month || '-01')::DATE AS month, parent_category, brand_name,
           sum(spend)::DOUBLE AS total_spend,
           100 * sum(spend)
               / nullif(sum(sum(spend)) OVER (PARTITION BY year_month, parent_category), 0)
               AS share_pct
    FROM purchases
    WHERE year_month IS NOT NULL
    GROUP BY year_month, parent_category, brand_name
)
SELECT year_month, parent_category, brand_name, total_spend, share_pct,
       if(total_spend IS NULL, NULL, rank() OVER (
           PARTITION BY year_month, parent_category ORDER BY total_spend DESC NULLS LAST
       )) AS rank_no,
       (SELECT earlier.share_pct FROM shares AS earlier
        WHERE earlier.parent_category = now.parent_category AND earlier.brand_name = now.brand_name
          AND earlier.month + INTERVAL 1 MONTH = now.month) AS prev_month_share_pct,
       (SELECT earlier.share_pct FROM shares AS earlier
        WHERE earlier.parent_category = now.parent_category AND earlier.brand_name = now.brand_name
          AND earlier.month + INTERVAL 1 YEAR = now.month) AS prev_year_share_pct
FROM shares AS now
WHERE brand_name <> ''
