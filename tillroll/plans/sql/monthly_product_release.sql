-- uses: monthly_full_build, run_data_tests
-- uses: export_category_performance, export_panel_summary, client_report_contents
WITH gate AS (
    SELECT count(*) AS failed FROM run_data_tests WHERE NOT passed
), deliveries (step_no, job_name, row_count) AS (
    SELECT 3, 'export_category_performance', count(*) FROM export_category_performance
    UNION ALL SELECT 4, 'export_panel_summary', count(*) FROM export_panel_summary
    UNION ALL SELECT 5, 'deliver_client_reports', count(*) FROM client_report_contents
)
SELECT 1 AS step_no, 'monthly_full_build' AS job_name, sum(row_count)::BIGINT AS row_count,
       'built' AS status
FROM monthly_full_build
WHERE is_stored
UNION ALL SELECT 2, 'run_data_tests', failed, if(failed = 0, 'passed', 'failed') FROM gate
UNION ALL SELECT *, (SELECT if(failed = 0, 'released', 'held') FROM gate) FROM deliveries
