-- Clean listings, sold listings, sold share and mean days on the market per
-- settlement type name and region.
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
metro AS (SELECT min(city_id) AS metro_id FROM city WHERE city = 'Северград'),
rows AS (
    SELECT t.type, CASE WHEN c.city_id = (SELECT metro_id FROM metro) THEN 'metro' ELSE 'hinterland' END AS region, a.days_exposition,
           CAST(round(a.days_exposition * 1000000) AS HUGEINT) AS days6
    FROM clean c
    JOIN advertisement a ON a.id = c.id
    JOIN settlement_type t ON t.type_id = c.type_id
)
SELECT
    type, region,
    count(*) AS listings,
    count(days_exposition) AS sold,
    CAST((20000 * count(days_exposition) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS sales_share,
    CASE WHEN count(days6) > 0 THEN CAST((2 * sum(days6) + count(days6) * 10000)
        // (2 * count(days6) * 10000) AS DOUBLE) / 100 END AS avg_days
FROM rows
GROUP BY type, region
