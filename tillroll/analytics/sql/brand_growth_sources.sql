-- uses: purchases
WITH lines AS (
    SELECT date_trunc('quarter', date_key) AS bought_in, *
    FROM purchases
    WHERE date_key BETWEEN DATE '2024-01-01' AND DATE '2026-03-31' AND item_price > 0
), compared AS (
    SELECT bought_in AS later FROM lines
    INTERSECT SELECT bought_in + INTERVAL 3 MONTH FROM lines
), buyers AS (
    SELECT later, parent_category, brand_name, user_key,
           ifnull(sum(spend) FILTER (bought_in < later), 0) AS was,
           ifnull(sum(spend) FILTER (bought_in = later), 0) AS now
    FROM lines JOIN compared ON bought_in IN (later, later - INTERVAL 3 MONTH)
    GROUP BY ALL
), typed AS (
    SELECT *, sum(was) OVER (PARTITION BY later, parent_category, brand_name) AS base,
           CASE WHEN sum(was) OVER panelist = 0 THEN 'joined_panel'
                WHEN sum(now) OVER panelist = 0 THEN 'left_panel'
                WHEN was > 0 AND now > 0 THEN 'retained'
                WHEN sum(was) OVER shopper = 0 THEN 'entered_category'
                WHEN sum(now) OVER shopper = 0 THEN 'left_category'
                WHEN now > 0 THEN 'won'
                ELSE 'lost' END AS buyer_type
    FROM buyers
    WINDOW panelist AS (PARTITION BY later, user_key),
           shopper AS (PARTITION BY later, user_key, parent_category)
)
SELECT year(later) || '-Q' || quarter(later) AS year_quarter, parent_category, brand_name,
       buyer_type, count(*) AS unique_buyers, sum(was)::DOUBLE AS previous_spend,
       sum(now)::DOUBLE AS current_spend,
       100 * sum(now - was)::DOUBLE / nullif(base, 0) AS growth_points
FROM typed
WHERE brand_name <> ''
GROUP BY later, parent_category, brand_name, buyer_type, base
