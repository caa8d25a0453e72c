-- uses: load_lookup_files
SELECT regexp_replace(lower(field_1), '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS folded
FROM load_lookup_files
WHERE file_name = 'brand_ignore.csv' AND field_1 IS NOT NULL
