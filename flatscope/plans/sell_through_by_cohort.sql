-- Percentage of each publication-month cohort of clean listings sold within
-- 30, 90 and 180 days, per region.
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
    SELECT CAST(date_trunc('month', a.first_day_exposition) AS DATE) AS cohort, CASE WHEN c.city_id = (SELECT metro_id FROM metro) THEN 'metro' ELSE 'hinterland' END AS region,
           a.days_exposition
    FROM clean c
    JOIN advertisement a ON a.id = c.id
    WHERE a.first_day_exposition IS NOT NULL
)
SELECT
    cohort, region, count(*) AS listings,
    CAST((20000 * count(*) FILTER (WHERE days_exposition <= 30) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS within_30,
    CAST((20000 * count(*) FILTER (WHERE days_exposition <= 90) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS within_90,
    CAST((20000 * count(*) FILTER (WHERE days_exposition <= 180) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS within_180
FROM rows
GROUP BY cohort, region
