-- uses: current_profiles, fact_transactions, load_lookup_files
WITH cells AS (
    SELECT field_1 AS gender, field_2 AS age_range, sum(TRY_CAST(field_4 AS BIGINT)) AS population
    FROM load_lookup_files
    WHERE file_name = 'census.csv' AND field_1 IS NOT NULL AND field_2 IS NOT NULL
    GROUP BY ALL
    HAVING population > 0
)
SELECT md5(id) AS user_key, gender, age_range,
       ifnull(population / (SELECT sum(population) FROM cells)
              * count(population) OVER () / count(*) OVER (PARTITION BY gender, age_range), 1)
           AS panel_weight
FROM raw_users
LEFT JOIN current_profiles USING (firebase_uid)
LEFT JOIN cells USING (gender, age_range)
WHERE md5(id) IN (SELECT user_key FROM fact_transactions)
