-- uses: labels_by_run
SELECT transaction_id, was.run_no, was.master_brand AS previous_brand,
       was.granular_category AS previous_category, was.parent_category AS previous_parent,
       hindsight.* EXCLUDE (transaction_id, run_no)
FROM labels_by_run AS was
JOIN labels_by_run AS hindsight USING (transaction_id)
WHERE was.run_no < 4 AND hindsight.run_no = 4
  AND (was.master_brand IS DISTINCT FROM hindsight.master_brand
       OR was.granular_category IS DISTINCT FROM hindsight.granular_category
       OR was.parent_category IS DISTINCT FROM hindsight.parent_category)
