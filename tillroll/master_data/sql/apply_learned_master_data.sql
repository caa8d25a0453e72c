-- uses: labels_by_run
SELECT * FROM labels_by_run WHERE run_no < 4
