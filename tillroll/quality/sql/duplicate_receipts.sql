-- uses: stg_receipts
WITH timed AS (
    SELECT *, regexp_replace(receipt_time, '[^0-9]', '', 'g')[1:4] AS minute FROM stg_receipts
)
SELECT receipt_id, first(receipt_id) OVER purchase AS original_receipt_id,
       user_id = first(user_id) OVER purchase AS same_user,
       count(*) OVER purchase AS upload_count, total_amount
FROM timed
WHERE store_name <> '' AND receipt_date IS NOT NULL AND total_amount IS NOT NULL
  AND length(minute) = 4
WINDOW purchase AS (
    PARTITION BY upper(store_name), receipt_date, total_amount, minute
    ORDER BY created_at NULLS LAST, receipt_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
)
QUALIFY receipt_id <> original_receipt_id
