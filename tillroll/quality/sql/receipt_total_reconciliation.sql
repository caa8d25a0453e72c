-- uses: stg_receipts
SELECT receipt_id, total_amount, count(id) AS line_count,
       count(id) - count(item_price) AS unpriced_lines,
       ifnull(sum(item_price::DECIMAL(18, 6)), 0)::DOUBLE AS line_total,
       (total_amount::DECIMAL(18, 6) - line_total::DECIMAL(18, 6))::DOUBLE AS difference,
       CASE WHEN line_count = 0 THEN 'no_lines'
            WHEN total_amount IS NULL THEN 'no_total'
            WHEN abs(difference) <= 0.01 THEN 'balanced'
            ELSE 'mismatch' END AS outcome
FROM stg_receipts LEFT JOIN raw_transactions USING (receipt_id)
GROUP BY receipt_id, total_amount
