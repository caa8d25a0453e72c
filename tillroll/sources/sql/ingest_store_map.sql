WITH elements AS (
    SELECT unnest(json_extract(CASE WHEN json_valid(body) THEN body END, '$.elements[*]')) AS shop
    FROM map_responses
), placed AS (
    SELECT shop, shop -> 'tags' AS tags,
           CASE WHEN (shop ->> 'type') = 'node' THEN shop ELSE shop -> 'center' END AS place
    FROM elements
)
SELECT DISTINCT
       (shop ->> 'id')::BIGINT AS osm_id,
       shop ->> 'type' AS osm_type,
       coalesce(tags ->> 'name', '') AS store_name,
       coalesce(tags ->> 'branch', '') AS branch,
       coalesce(tags ->> 'brand', '') AS brand,
       (place ->> 'lat')::DOUBLE AS lat,
       (place ->> 'lon')::DOUBLE AS lng,
       coalesce(tags ->> 'addr:street', '') AS street,
       coalesce(tags ->> 'addr:housenumber', '') AS housenumber,
       coalesce(tags ->> 'addr:postcode', '') AS postcode,
       coalesce(tags ->> 'addr:city', '') AS city,
       coalesce(tags ->> 'addr:province', '') AS province,
       coalesce(tags ->> 'phone', '') AS phone,
       coalesce(tags ->> 'opening_hours', '') AS opening_hours
FROM placed
