-- Asking prices in one-million bands per region; 30 and above share the top
-- band, negative prices band -1.
WITH metro AS (SELECT min(city_id) AS metro_id FROM city WHERE city = 'Северград'),
bands AS (
    SELECT CASE WHEN f.city_id = (SELECT metro_id FROM metro) THEN 'metro' ELSE 'hinterland' END AS region,
           CASE WHEN a.last_price < 0 THEN -1
                WHEN a.last_price >= 30000000 THEN 30
                ELSE CAST(floor(a.last_price / 1000000) AS INTEGER) END AS band
    FROM flats f
    JOIN advertisement a ON a.id = f.id
    WHERE a.last_price IS NOT NULL
),
counts AS (SELECT region, band, count(*) AS listings FROM bands GROUP BY region, band)
SELECT
    region, band, listings,
    CAST((20000 * listings + sum(listings) OVER (PARTITION BY region))
        // (2 * sum(listings) OVER (PARTITION BY region)) AS DOUBLE) / 100 AS share
FROM counts
