-- uses: extracts_then_and_now
-- Uploads only add lines, so no cell is withdrawn.
SELECT client_name, change, became.* EXCLUDE (client_name)
FROM extracts_then_and_now
WHERE change <> 'unchanged'
