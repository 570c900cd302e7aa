-- Mean unit price and sold share of clean listings per total-area band and region.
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
    SELECT CASE WHEN c.city_id = (SELECT metro_id FROM metro) THEN 'metro' ELSE 'hinterland' END AS region,
           CASE WHEN c.total_area < 30 THEN 'under_30' WHEN c.total_area < 50 THEN '30_to_50'
                WHEN c.total_area < 70 THEN '50_to_70' WHEN c.total_area < 100 THEN '70_to_100'
                ELSE '100_plus' END AS area_band,
           a.days_exposition,
           CASE WHEN a.last_price IS NOT NULL THEN
            (2 * CAST(round(a.last_price * 1000000) AS HUGEINT) * CAST(10000000000000000 AS HUGEINT)
             + CAST(round(c.total_area * 1000000) AS HUGEINT))
            // (2 * CAST(round(c.total_area * 1000000) AS HUGEINT)) END AS ratio16
    FROM clean c
    JOIN advertisement a ON a.id = c.id
)
SELECT region, area_band, count(*) AS listings, CASE WHEN count(ratio16) > 0 THEN CAST((2 * sum(ratio16) + count(ratio16) * CAST(100000000000000 AS HUGEINT))
        // (2 * count(ratio16) * CAST(100000000000000 AS HUGEINT)) AS DOUBLE) / 100 END AS avg_unit_price,
       CAST((20000 * count(days_exposition) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS sales_share
FROM rows
GROUP BY region, area_band
