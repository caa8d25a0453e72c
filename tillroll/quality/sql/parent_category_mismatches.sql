-- uses: purchases, dim_category
SELECT granular_category, line.parent_category AS extracted_parent,
       listed.parent_category AS expected_parent, count(*) AS line_count,
       ifnull(sum(spend), 0)::DOUBLE AS total_spend
FROM purchases AS line JOIN dim_category AS listed USING (granular_category)
WHERE line.parent_category <> listed.parent_category
GROUP BY ALL
