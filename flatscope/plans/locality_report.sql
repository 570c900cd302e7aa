-- The fifteen places outside the main city with the most clean listings.
-- Unit prices are rounded to 2 decimals per listing before averaging; every
-- mean is rounded half up from exact integer arithmetic.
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
    SELECT
        y.city, t.type, a.days_exposition, c.rooms, c.balcony, c.floor,
        CASE WHEN a.last_price IS NOT NULL THEN
            (200 * CAST(round(a.last_price * 1000000) AS HUGEINT) + CAST(round(c.total_area * 1000000) AS HUGEINT))
            // (2 * CAST(round(c.total_area * 1000000) AS HUGEINT)) END AS price2,
        CAST(round(c.total_area * 1000000) AS HUGEINT) AS area6,
        CAST(round(a.days_exposition * 1000000) AS HUGEINT) AS days6,
        CAST(c.rooms AS HUGEINT) * 1000000 AS rooms6,
        CAST(round(c.balcony * 1000000) AS HUGEINT) AS balcony6
    FROM clean c
    JOIN advertisement a ON a.id = c.id
    JOIN settlement_type t ON t.type_id = c.type_id
    JOIN city y ON y.city_id = c.city_id
    WHERE y.city <> 'Северград'
)
SELECT
    city,
    array_to_string(list_sort(list(DISTINCT type)), ', ') AS union_type,
    count(*) AS total_flats,
    CAST((20000 * count(days_exposition) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS sales_share,
    CASE WHEN count(price2) > 0 THEN CAST((2 * sum(price2) + count(price2)) // (2 * count(price2)) AS DOUBLE) / 100 END
        AS avg_sq_meter_price,
    CASE WHEN count(area6) > 0 THEN CAST((2 * sum(area6) + count(area6) * 10000)
            // (2 * count(area6) * 10000) AS DOUBLE) / 100 END AS avg_total_area,
    CASE WHEN count(days6) > 0 THEN CAST((2 * sum(days6) + count(days6) * 10000)
            // (2 * count(days6) * 10000) AS DOUBLE) / 100 END AS avg_days_exposition,
    CASE WHEN count(rooms6) > 0 THEN CAST((2 * sum(rooms6) + count(rooms6) * 10000)
            // (2 * count(rooms6) * 10000) AS DOUBLE) / 100 END AS avg_rooms,
    CASE WHEN count(balcony6) > 0 THEN CAST((2 * sum(balcony6) + count(balcony6) * 10000)
            // (2 * count(balcony6) * 10000) AS DOUBLE) / 100 END AS avg_balcony,
    CAST(list_sort(list(rooms) FILTER (WHERE rooms IS NOT NULL))[CAST(ceil(0.5 * count(rooms)) AS BIGINT)] AS INTEGER) AS rooms_median,
    list_sort(list(balcony) FILTER (WHERE balcony IS NOT NULL))[CAST(ceil(0.5 * count(balcony)) AS BIGINT)] AS balcony_median,
    CAST(list_sort(list(floor) FILTER (WHERE floor IS NOT NULL))[CAST(ceil(0.5 * count(floor)) AS BIGINT)] AS INTEGER) AS floor_median
FROM rows
GROUP BY city
ORDER BY total_flats DESC, city ASC
LIMIT 15
