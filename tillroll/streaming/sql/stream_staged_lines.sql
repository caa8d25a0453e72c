-- uses: stg_transactions, stg_receipts
SELECT transaction_id, receipt_id, line.user_id, line.store_name, store_branch, source,
       normalized_brand, granular_category, parent_category, item_price, quantity,
       transaction_date, receipt.created_at AS uploaded_at, line.created_at
FROM stg_transactions AS line JOIN stg_receipts AS receipt USING (receipt_id)
WHERE line.created_at BETWEEN receipt.created_at AND receipt.created_at + INTERVAL 168 HOURS
