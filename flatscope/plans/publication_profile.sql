-- Urban clean listings per month of publication, pooled over the complete
-- years. Means are rounded half up from exact integer arithmetic: unit prices
-- are carried with 16 decimals, areas with 6.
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
        month(a.first_day_exposition) AS m,
        CASE WHEN a.last_price IS NOT NULL THEN
            (2 * CAST(round(a.last_price * 1000000) AS HUGEINT) * CAST(10000000000000000 AS HUGEINT)
             + CAST(round(c.total_area * 1000000) AS HUGEINT))
            // (2 * CAST(round(c.total_area * 1000000) AS HUGEINT)) END AS ratio16,
        CAST(round(c.total_area * 1000000) AS HUGEINT) AS area6
    FROM clean c
    JOIN advertisement a ON a.id = c.id
    JOIN settlement_type t ON t.type_id = c.type_id
    WHERE t.type = 'город' AND a.first_day_exposition IS NOT NULL
      AND year(a.first_day_exposition) NOT IN (2014, 2019)
)
SELECT
    CAST(m AS INTEGER) AS month_start,
    count(*) AS start_count,
    CASE WHEN count(ratio16) > 0 THEN CAST((2 * sum(ratio16) + count(ratio16) * CAST(100000000000000 AS HUGEINT))
            // (2 * count(ratio16) * CAST(100000000000000 AS HUGEINT)) AS DOUBLE) / 100 END AS avg_start_meter_price,
    CASE WHEN count(area6) > 0 THEN CAST((2 * sum(area6) + count(area6) * 10000)
            // (2 * count(area6) * 10000) AS DOUBLE) / 100 END AS avg_start_total_area
FROM rows
GROUP BY m
