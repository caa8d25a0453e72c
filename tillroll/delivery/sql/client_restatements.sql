-- uses: extracts_then_and_now
SELECT client_name, year_month,
       count(*) FILTER (change = 'added') AS added_cells,
       count(*) FILTER (change = 'withdrawn') AS withdrawn_cells,
       count(*) FILTER (change = 'revised') AS revised_cells,
       count(*) FILTER (change = 'unchanged') AS unchanged_cells,
       ifnull(sum(was.total_spend::DECIMAL(28, 9)), 0)::DOUBLE AS spend_before,
       ifnull(sum(became.total_spend::DECIMAL(28, 9)), 0)::DOUBLE AS spend_after
FROM extracts_then_and_now
GROUP BY client_name, year_month
HAVING unchanged_cells < count(*)
