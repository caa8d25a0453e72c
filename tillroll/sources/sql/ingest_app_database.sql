WITH loaded AS (
    SELECT 'TRANSACTIONS' AS table_name, updated_at, [UNPACK(COLUMNS(*)::VARCHAR)] AS cells
    FROM raw_transactions
    UNION ALL
    SELECT 'RECEIPTS', updated_at, [UNPACK(COLUMNS(*)::VARCHAR)]
    FROM raw_receipts
    WHERE status = 'COMPLETED'
    UNION ALL
    SELECT 'USERS', updated_at, [UNPACK(COLUMNS(*)::VARCHAR)] FROM raw_users
    UNION ALL
    SELECT 'USER_PROFILES', updated_at,
           [UNPACK(COLUMNS(* EXCLUDE (age_range, household_size))::VARCHAR)]
    FROM raw_user_profiles
), widths (table_name, column_count) AS (
    VALUES ('TRANSACTIONS', 22), ('RECEIPTS', 14), ('USERS', 5), ('USER_PROFILES', 7)
)
SELECT table_name, count(cells) AS rows_loaded, column_count,
       ifnull(sum(len(cells) - list_count(cells)), 0)::BIGINT AS null_values,
       max(updated_at) AS latest_update
FROM widths LEFT JOIN loaded USING (table_name)
GROUP BY ALL
