-- Exact 10th, 50th and 90th percentiles of days on the market of sold clean
-- listings per region and settlement type name.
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
    SELECT CASE WHEN c.city_id = (SELECT metro_id FROM metro) THEN 'metro' ELSE 'hinterland' END AS region, t.type, a.days_exposition
    FROM clean c
    JOIN advertisement a ON a.id = c.id
    JOIN settlement_type t ON t.type_id = c.type_id
    WHERE a.days_exposition IS NOT NULL
)
SELECT
    region, type, count(*) AS sold,
    list_sort(list(days_exposition) FILTER (WHERE days_exposition IS NOT NULL))[CAST(ceil(0.1 * count(days_exposition)) AS BIGINT)] AS p10,
    list_sort(list(days_exposition) FILTER (WHERE days_exposition IS NOT NULL))[CAST(ceil(0.5 * count(days_exposition)) AS BIGINT)] AS p50,
    list_sort(list(days_exposition) FILTER (WHERE days_exposition IS NOT NULL))[CAST(ceil(0.9 * count(days_exposition)) AS BIGINT)] AS p90
FROM rows
GROUP BY region, type
