-- uses: ignored_brands
SELECT normalized_brand AS input_brand, count(*) AS line_count
FROM raw_transactions
WHERE input_brand <> ''
  AND input_brand NOT IN (SELECT master_brand FROM brand_master)
  AND regexp_replace(lower(input_brand), '^[\s\pZ]+|[\s\pZ]+$', '', 'g')
      NOT IN (FROM ignored_brands)
GROUP BY ALL
