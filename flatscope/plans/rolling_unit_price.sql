-- Mean unit price of the clean listings a place published in each month and
-- the two calendar months before it, for every month with listings.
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
    SELECT y.city, CAST(date_trunc('month', a.first_day_exposition) AS DATE) AS month_start, CASE WHEN a.last_price IS NOT NULL THEN
            (2 * CAST(round(a.last_price * 1000000) AS HUGEINT) * CAST(10000000000000000 AS HUGEINT)
             + CAST(round(c.total_area * 1000000) AS HUGEINT))
            // (2 * CAST(round(c.total_area * 1000000) AS HUGEINT)) END AS ratio16
    FROM clean c
    JOIN advertisement a ON a.id = c.id
    JOIN city y ON y.city_id = c.city_id
    WHERE a.first_day_exposition IS NOT NULL AND a.last_price IS NOT NULL AND y.city IS NOT NULL
),
months AS (SELECT DISTINCT city, month_start FROM rows)
SELECT m.city, m.month_start, count(*) AS rolling_listings, CASE WHEN count(ratio16) > 0 THEN CAST((2 * sum(ratio16) + count(ratio16) * CAST(100000000000000 AS HUGEINT))
        // (2 * count(ratio16) * CAST(100000000000000 AS HUGEINT)) AS DOUBLE) / 100 END AS rolling_unit_price
FROM months m
JOIN rows r ON r.city = m.city
           AND r.month_start >= CAST(m.month_start - INTERVAL 2 MONTH AS DATE)
           AND r.month_start <= m.month_start
GROUP BY m.city, m.month_start
