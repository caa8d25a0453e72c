-- uses: stg_store_locations
SELECT chain.*, nullif(count(shop.latitude), 0) AS location_count,
       mode(city ORDER BY city) AS typical_city,
       mode(province ORDER BY province) AS typical_province,
       mean(latitude) AS avg_latitude, mean(longitude) AS avg_longitude
FROM store_lookup AS chain
LEFT JOIN stg_store_locations AS shop ON upper(shop.store_name) = upper(chain.store_name)
GROUP BY ALL
