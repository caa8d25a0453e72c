-- uses: purchases, current_profiles
WITH answers AS (
    SELECT md5(id) AS user_key, unnest(['gender', 'age_range', 'household_size']) AS attribute,
           ifnull(nullif(trim(unnest([gender, age_range, household_size::TEXT]), ' '), ''),
                  'unknown') AS segment
    FROM raw_users LEFT JOIN current_profiles USING (firebase_uid)
), lines AS (
    SELECT year(date_key) || '-Q' || quarter(date_key) AS year_quarter, *
    FROM purchases JOIN answers USING (user_key)
    WHERE date_key BETWEEN DATE '2024-01-01' AND DATE '2026-03-31'
), categories AS (
    SELECT year_quarter, parent_category, count(DISTINCT user_key) AS category_buyers
    FROM lines GROUP BY ALL
), category_segments AS (
    SELECT year_quarter, parent_category, attribute, segment,
           count(DISTINCT user_key) AS segment_buyers
    FROM lines GROUP BY ALL
), brands AS (
    SELECT year_quarter, parent_category, brand_name, count(DISTINCT user_key) AS brand_buyers
    FROM lines GROUP BY ALL
), brand_segments AS (
    SELECT year_quarter, parent_category, brand_name, attribute, segment,
           count(DISTINCT user_key) AS unique_buyers, ifnull(sum(spend), 0)::DOUBLE AS total_spend
    FROM lines WHERE brand_name <> '' GROUP BY ALL
)
SELECT brand_segments.*, 100 * unique_buyers / brand_buyers AS buyer_pct,
       100 * segment_buyers / category_buyers AS category_buyer_pct,
       100 * buyer_pct / category_buyer_pct AS affinity_index
FROM brand_segments NATURAL JOIN brands NATURAL JOIN category_segments NATURAL JOIN categories
