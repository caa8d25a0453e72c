-- uses: ingest_store_map
SELECT osm_id, osm_type, trim(COLUMNS(['store_name', 'branch', 'brand']), ' '),
       lat AS latitude, lng AS longitude,
       trim(COLUMNS(['street', 'housenumber', 'postcode', 'city', 'province']), ' '),
       trim(opening_hours, ' ') AS opening_hours
FROM ingest_store_map
WHERE lat + lng IS NOT NULL
