-- For each clean priced listing, the ads of its place and rooms that were active on its first day, and the cheaper ones.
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
    SELECT c.id, y.city, CAST(c.rooms AS INTEGER) AS rooms, a.last_price / c.total_area AS unit_price, a.first_day_exposition AS first_day,
           a.first_day_exposition + CAST(floor(a.days_exposition) AS INTEGER) AS removed_on
    FROM clean c
    JOIN advertisement a ON a.id = c.id
    JOIN city y ON y.city_id = c.city_id
    WHERE a.last_price IS NOT NULL AND y.city IS NOT NULL AND c.rooms IS NOT NULL AND a.first_day_exposition IS NOT NULL
)
SELECT x.id, x.city, x.rooms, x.unit_price, count(y.id) AS rivals, count(y.id) FILTER (y.unit_price < x.unit_price) AS cheaper_rivals
FROM rows x
LEFT JOIN rows y ON y.city = x.city AND y.rooms = x.rooms AND y.id <> x.id
    AND y.first_day <= x.first_day AND (y.removed_on IS NULL OR y.removed_on > x.first_day)
GROUP BY x.id, x.city, x.rooms, x.unit_price
