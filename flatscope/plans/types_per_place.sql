-- The distinct settlement type names each place name has listings under.
SELECT
    y.city,
    array_to_string(list_sort(list(DISTINCT t.type)), ', ') AS types,
    CAST(count(DISTINCT t.type) AS INTEGER) AS type_count
FROM flats f
JOIN settlement_type t ON t.type_id = f.type_id
JOIN city y ON y.city_id = f.city_id
WHERE y.city IS NOT NULL
GROUP BY y.city
