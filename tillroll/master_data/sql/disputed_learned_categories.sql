-- uses: apply_learned_master_data, stg_transactions
WITH votes AS (
    SELECT normalized_name, label.granular_category AS learned_category,
           line.granular_category AS extracted, min(run_no) AS run_no, count(*) AS lines,
           extracted NOT IN ('', learned_category) AS dissents
    FROM apply_learned_master_data AS label
    JOIN stg_transactions AS line USING (transaction_id)
    WHERE category_source = 'learned'
    GROUP BY normalized_name, learned_category, extracted
)
SELECT normalized_name, learned_category, min(run_no) AS first_run_no,
       sum(if(extracted = learned_category, lines, 0))::BIGINT AS agreeing_lines,
       sum(if(dissents, lines, 0))::BIGINT AS overruled_lines,
       first(extracted ORDER BY lines DESC, extracted) FILTER (dissents) AS rival_category,
       max(lines) FILTER (dissents) AS rival_lines,
       rival_lines > agreeing_lines AS is_outvoted
FROM votes
GROUP BY normalized_name, learned_category
HAVING overruled_lines > 0
