-- uses: non_product_categories
SELECT id AS transaction_id, user_id, receipt_id,
       trim(store_name, ' ') AS store_name, trim(item_name, ' ') AS item_name,
       item_price, ifnull(quantity, 1) AS quantity, unit_price,
       trim(normalized_name, ' ') AS normalized_name,
       trim(normalized_brand, ' ') AS normalized_brand,
       is_premium IS TRUE AS is_premium, is_discount IS TRUE AS is_discount, false AS is_deposit,
       CASE category
           WHEN 'ALCOHOL' THEN 'Alcohol (Beer, Cider, Wine, Whisky, Vodka, Gin, Cava, Champagne)'
           WHEN 'MEAT_FISH' THEN 'Meat & Poultry (Raw)'
           ELSE trim(category, ' ') END AS parent_category,
       trim(granular_category, ' ') AS granular_category,
       health_score, trim(unit_of_measure, ' ') AS unit_of_measure,
       weight_or_volume, price_per_unit_measure, date AS transaction_date, created_at
FROM raw_transactions AS line
WHERE receipt_id IN (SELECT id FROM raw_receipts WHERE upper(status) = 'COMPLETED')
  AND line.is_deposit IS NOT TRUE
  AND trim(category, ' ') NOT IN (SELECT unnest(parents) FROM non_product_categories)
  AND trim(line.granular_category, ' ')
      NOT IN (SELECT unnest(granulars) FROM non_product_categories)
