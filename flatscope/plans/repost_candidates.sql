-- Groups of two or more advertised flats with identical attributes and price.
SELECT
    min(f.id) AS first_id,
    count(*) AS group_size,
    list_sort(list(f.id)) AS ids,
    min(a.first_day_exposition) AS first_published
FROM flats f
JOIN advertisement a ON a.id = f.id
WHERE f.city_id IS NOT NULL AND f.type_id IS NOT NULL AND f.total_area IS NOT NULL
  AND f.rooms IS NOT NULL AND f.floor IS NOT NULL AND f.floors_total IS NOT NULL
  AND a.last_price IS NOT NULL
GROUP BY f.city_id, f.type_id, f.total_area, f.rooms, f.floor, f.floors_total, a.last_price
HAVING count(*) >= 2
