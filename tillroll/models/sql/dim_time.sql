-- uses: load_lookup_files
WITH days AS (
    SELECT range::DATE AS date_key FROM range(DATE '2024-01-01', DATE '2031-01-01', INTERVAL 1 DAY)
), named AS (
    SELECT DISTINCT ON (field_1) *
    FROM load_lookup_files
    WHERE file_name = 'holidays.csv' AND outcome = 'loaded'
    ORDER BY line_no
)
SELECT date_key, isodow(date_key)::INT AS day_of_week, dayname(date_key) AS day_of_week_name,
       day(date_key)::INT AS day_of_month, dayofyear(date_key)::INT AS day_of_year,
       week(date_key)::INT AS week_of_year, week(date_key)::INT AS iso_week_of_year,
       month(date_key)::INT AS month_number, monthname(date_key) AS month_name,
       quarter(date_key)::INT AS quarter_number, year(date_key)::INT AS year,
       date_key - day_of_week + 1 AS week_start, date_key - day_of_month + 1 AS month_start,
       last_day(date_key) AS month_end, make_date(year, 3 * quarter_number - 2, 1) AS quarter_start,
       strftime(date_key, '%Y-%m') AS year_month, day_of_week > 5 AS is_weekend,
       field_1 IS NOT NULL AS is_holiday,
       field_2 AS holiday_name, field_3 AS holiday_name_nl, field_4 AS holiday_name_fr
FROM days LEFT JOIN named ON field_1 = date_key::VARCHAR
