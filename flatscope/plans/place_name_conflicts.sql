-- Place names held by two or more place codes, with the flats using any of them.
WITH shared AS (
    SELECT city, list_sort(list(city_id)) AS city_ids
    FROM city
    WHERE city IS NOT NULL
    GROUP BY city
    HAVING count(*) >= 2
)
SELECT
    s.city,
    s.city_ids,
    (SELECT count(*) FROM flats f WHERE list_contains(s.city_ids, f.city_id)) AS listings
FROM shared s
