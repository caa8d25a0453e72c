-- uses: fact_transactions
SELECT transaction_id, date_key, store_name,
       CASE WHEN date_key IS NULL THEN 'missing'
            WHEN year(date_key) < 2024 THEN 'before_calendar'
            WHEN year(date_key) > 2030 THEN 'after_calendar'
            WHEN date_key > DATE '2026-03-31' THEN 'future' END AS problem
FROM fact_transactions
WHERE problem IS NOT NULL
