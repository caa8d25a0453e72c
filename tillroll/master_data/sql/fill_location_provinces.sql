-- uses: stg_store_locations
SELECT osm_id, osm_type, store_name, ifnull(nearest.province, shop.province) AS province,
       CASE WHEN shop.province <> '' THEN 'tag'
            WHEN distance_km IS NULL THEN 'none'
            ELSE 'nearest' END AS province_source,
       distance_km
FROM stg_store_locations AS shop
LEFT JOIN LATERAL (
    SELECT other.province,
           2 * 6371 * asin(sqrt(
               sin(radians(other.latitude - shop.latitude) / 2) ^ 2
               + cos(radians(other.latitude)) * cos(radians(shop.latitude))
                 * sin(radians(other.longitude - shop.longitude) / 2) ^ 2
           )) AS distance_km
    FROM stg_store_locations AS other
    WHERE shop.province = '' AND other.province <> ''
    ORDER BY distance_km, other.province
    LIMIT 1
) AS nearest ON true
