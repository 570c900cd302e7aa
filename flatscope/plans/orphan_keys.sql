-- Codes used by flats that their lookup tables lack, with how many flats use them.
SELECT 'city' AS kind, f.city_id AS code, count(*) AS listings
FROM flats f
WHERE f.city_id IS NOT NULL AND f.city_id NOT IN (SELECT city_id FROM city)
GROUP BY f.city_id
UNION ALL
SELECT 'type' AS kind, f.type_id AS code, count(*) AS listings
FROM flats f
WHERE f.type_id IS NOT NULL AND f.type_id NOT IN (SELECT type_id FROM settlement_type)
GROUP BY f.type_id
