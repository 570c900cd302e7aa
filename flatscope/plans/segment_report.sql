-- Closed urban clean listings per region and time-on-market bucket. Means are
-- rounded half up from exact integer arithmetic: unit prices are carried with
-- 16 decimals, areas in hundredths.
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
    SELECT
        CASE WHEN c.city_id = (SELECT metro_id FROM metro) THEN 'metro' ELSE 'hinterland' END AS region,
        CASE WHEN a.days_exposition <= 30 THEN 'up_to_month'
             WHEN a.days_exposition <= 90 THEN 'up_to_quarter'
             WHEN a.days_exposition <= 180 THEN 'up_to_half_year'
             ELSE 'over_half_year' END AS activity_category,
        (2 * CAST(round(a.last_price * 1000000) AS HUGEINT) * CAST(10000000000000000 AS HUGEINT)
            + CAST(round(c.total_area * 1000000) AS HUGEINT))
            // (2 * CAST(round(c.total_area * 1000000) AS HUGEINT)) AS ratio16,
        CAST(round(c.total_area * 100) AS HUGEINT) AS area100,
        c.rooms, c.balcony, c.floor
    FROM clean c
    JOIN advertisement a ON a.id = c.id
    JOIN settlement_type t ON t.type_id = c.type_id
    WHERE t.type = 'город' AND a.days_exposition IS NOT NULL
),
seg AS (
    SELECT
        region, activity_category,
        count(*) AS count_flats,
        CASE WHEN count(ratio16) > 0 THEN CAST((2 * sum(ratio16) + count(ratio16) * CAST(100000000000000 AS HUGEINT))
            // (2 * count(ratio16) * CAST(100000000000000 AS HUGEINT)) AS DOUBLE) / 100 END AS avg_meter_price,
        CAST((2 * sum(area100) + count(area100)) // (2 * count(area100)) AS DOUBLE) / 100 AS avg_total_area,
        list_sort(list(rooms) FILTER (WHERE rooms IS NOT NULL))[CAST(ceil(0.5 * count(rooms)) AS BIGINT)] AS rooms_median,
        list_sort(list(balcony) FILTER (WHERE balcony IS NOT NULL))[CAST(ceil(0.5 * count(balcony)) AS BIGINT)] AS balcony_median,
        list_sort(list(floor) FILTER (WHERE floor IS NOT NULL))[CAST(ceil(0.5 * count(floor)) AS BIGINT)] AS floor_median
    FROM rows
    GROUP BY region, activity_category
)
SELECT
    region, activity_category, count_flats, avg_meter_price, avg_total_area,
    CAST(rooms_median AS INTEGER) AS rooms_median, balcony_median, CAST(floor_median AS INTEGER) AS floor_median,
    CAST((20000 * count_flats + sum(count_flats) OVER (PARTITION BY region))
        // (2 * sum(count_flats) OVER (PARTITION BY region)) AS DOUBLE) / 100 AS flats_share
FROM seg
ORDER BY CASE region WHEN 'metro' THEN 0 ELSE 1 END,
         CASE activity_category WHEN 'up_to_month' THEN 1 WHEN 'up_to_quarter' THEN 2
                                WHEN 'up_to_half_year' THEN 3 ELSE 4 END
