WITH readable AS (
    SELECT DISTINCT crawl_id, page_no, body
    FROM product_pages
    WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END
), pages AS MATERIALIZED (
    SELECT crawl_id, page_no, json_extract(body, '$.products[*]') AS products FROM readable
), listed AS (
    SELECT unnest(products) AS product
    FROM pages AS page
    WHERE NOT EXISTS (
        FROM pages AS earlier
        WHERE earlier.crawl_id = page.crawl_id
          AND earlier.page_no <= page.page_no
          AND len(earlier.products) = 0
    )
)
SELECT product ->> 'code' AS barcode,
       product ->> 'product_name' AS product_name,
       product ->> 'brands' AS brands_raw,
       regexp_replace(split_part(coalesce(brands_raw, ''), ',', 1), '^[\s\pZ]+|[\s\pZ]+$', '', 'g')
           AS primary_brand,
       replace(coalesce(product ->> '$.categories_tags[0]', ''), 'en:', '') AS off_category,
       product ->> 'stores' AS stores,
       product ->> 'quantity' AS quantity,
       product ->> 'nutriscore_grade' AS nutriscore,
       TRY_CAST(regexp_extract(product ->> 'nova_group', '^[0-9]+$') AS INTEGER) AS nova_group,
       product ->> 'ecoscore_grade' AS ecoscore
FROM listed
