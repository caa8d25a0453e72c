-- uses: mart_panel_summary
SELECT row_number() OVER (ORDER BY year_month NULLS LAST)::INT AS line_no, * FROM mart_panel_summary
