-- Merging all lines gives the same table as rebuilding it.
-- uses: fact_transactions
SELECT * FROM fact_transactions
