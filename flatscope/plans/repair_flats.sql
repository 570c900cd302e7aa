-- Flats with ceiling heights typed ten times too high corrected, and gaps filled with medians by place or by rooms.
WITH fixed AS (
    SELECT * REPLACE (CASE WHEN ceiling_height BETWEEN 20 AND 50 THEN ceiling_height / 10 ELSE ceiling_height END AS ceiling_height),
           coalesce(ceiling_height BETWEEN 20 AND 50, false) AS mistyped,
           CASE WHEN total_area > 0 THEN living_area / total_area END AS living_share,
           CASE WHEN total_area > 0 THEN kitchen_area / total_area END AS kitchen_share
    FROM flats
),
by_place AS (
    SELECT city_id, quantile_disc(ceiling_height, 0.5) AS ceiling, quantile_disc(balcony, 0.5) AS balconies,
           quantile_disc(airports_nearest, 0.5) AS airports, quantile_disc(parks_around3000, 0.5) AS parks,
           quantile_disc(ponds_around3000, 0.5) AS ponds
    FROM fixed WHERE city_id IS NOT NULL GROUP BY city_id
),
by_rooms AS (
    SELECT rooms, quantile_disc(living_share, 0.5) AS living, quantile_disc(kitchen_share, 0.5) AS kitchen
    FROM fixed WHERE rooms IS NOT NULL GROUP BY rooms
),
overall AS (
    SELECT quantile_disc(ceiling_height, 0.5) AS ceiling, quantile_disc(balcony, 0.5) AS balconies,
           quantile_disc(airports_nearest, 0.5) AS airports, quantile_disc(parks_around3000, 0.5) AS parks,
           quantile_disc(ponds_around3000, 0.5) AS ponds, quantile_disc(living_share, 0.5) AS living,
           quantile_disc(kitchen_share, 0.5) AS kitchen
    FROM fixed
),
filled AS (
    SELECT f.id, f.mistyped,
           f.ceiling_height AS c0, f.balcony AS b0, f.living_area AS l0, f.kitchen_area AS k0,
           f.airports_nearest AS a0, f.parks_around3000 AS pa0, f.ponds_around3000 AS po0,
           coalesce(f.ceiling_height, p.ceiling, o.ceiling) AS ceiling_height,
           coalesce(f.balcony, p.balconies, o.balconies) AS balcony,
           coalesce(f.living_area, f.total_area * coalesce(r.living, o.living)) AS living_area,
           coalesce(f.kitchen_area, f.total_area * coalesce(r.kitchen, o.kitchen)) AS kitchen_area,
           coalesce(f.airports_nearest, p.airports, o.airports) AS airports_nearest,
           coalesce(f.parks_around3000, p.parks, o.parks) AS parks_around3000,
           coalesce(f.ponds_around3000, p.ponds, o.ponds) AS ponds_around3000
    FROM fixed f
    CROSS JOIN overall o
    LEFT JOIN by_place p ON p.city_id = f.city_id
    LEFT JOIN by_rooms r ON r.rooms = f.rooms
)
SELECT id, ceiling_height, balcony, living_area, kitchen_area, airports_nearest, parks_around3000, ponds_around3000,
       list_filter([
           CASE WHEN a0 IS NULL AND airports_nearest IS NOT NULL THEN 'airports_nearest' END,
           CASE WHEN b0 IS NULL AND balcony IS NOT NULL THEN 'balcony' END,
           CASE WHEN mistyped OR (c0 IS NULL AND ceiling_height IS NOT NULL) THEN 'ceiling_height' END,
           CASE WHEN k0 IS NULL AND kitchen_area IS NOT NULL THEN 'kitchen_area' END,
           CASE WHEN l0 IS NULL AND living_area IS NOT NULL THEN 'living_area' END,
           CASE WHEN pa0 IS NULL AND parks_around3000 IS NOT NULL THEN 'parks_around3000' END,
           CASE WHEN po0 IS NULL AND ponds_around3000 IS NOT NULL THEN 'ponds_around3000' END
       ], lambda x: x IS NOT NULL) AS changed
FROM filled
