-- Each clean listing's unit price against the lower median of its place name
-- and room count.
WITH limits AS (
    SELECT
        list_sort(list(total_area) FILTER (WHERE total_area IS NOT NULL))[CAST(ceil(0.99 * count(total_area)) AS BIGINT)] AS area_hi,
        list_sort(list(rooms) FILTER (WHERE rooms IS NOT NULL))[CAST(ceil(0.99 * count(rooms)) AS BIGINT)] AS rooms_hi,
        list_sort(list(balcony) FILTER (WHERE balcony IS NOT NULL))[CAST(ceil(0.99 * count(balcony)) AS BIGINT)] AS balcony_hi,
        list_sort(list(ceiling_height) FILTER (WHERE ceiling_height IS NOT NULL))[CAST(ceil(0.99 * count(ceiling_height)) AS BIGINT)] AS ceiling_hi,
        list_sort(list(ceiling_height) FILTER (WHERE ceiling_height IS NOT NULL))[CAST(ceil(0.01 * count(ceiling_height)) AS BIGINT)] AS ceiling_lo
    FROM flats
),
clean AS (
    SELECT f.*
    FROM flats f, limits l
    WHERE f.total_area < l.area_hi
      AND (f.rooms < l.rooms_hi OR f.rooms IS NULL)
      AND (f.balcony < l.balcony_hi OR f.balcony IS NULL)
      AND ((f.ceiling_height < l.ceiling_hi AND f.ceiling_height > l.ceiling_lo) OR f.ceiling_height IS NULL)
),
rows AS (
    SELECT c.id, y.city, c.rooms, a.last_price / c.total_area AS unit_price
    FROM clean c
    JOIN advertisement a ON a.id = c.id
    JOIN city y ON y.city_id = c.city_id
    WHERE a.last_price IS NOT NULL AND y.city IS NOT NULL
),
segments AS (
    SELECT city, rooms, list_sort(list(unit_price) FILTER (WHERE unit_price IS NOT NULL))[CAST(ceil(0.5 * count(unit_price)) AS BIGINT)] AS segment_median, count(*) AS segment_listings
    FROM rows
    WHERE rooms IS NOT NULL
    GROUP BY city, rooms
)
SELECT
    r.id, r.city, CAST(r.rooms AS INTEGER) AS rooms, r.unit_price, s.segment_median, s.segment_listings,
    r.unit_price / s.segment_median AS ratio
FROM rows r
JOIN segments s ON s.city = r.city AND s.rooms = r.rooms
