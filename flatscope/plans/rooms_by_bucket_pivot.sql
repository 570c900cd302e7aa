-- Closed urban clean listings by room group against time-on-market bucket, per region.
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
           CASE WHEN c.rooms IS NULL THEN 'unknown' WHEN c.rooms >= 6 THEN '6+'
                ELSE CAST(c.rooms AS VARCHAR) END AS rooms_group,
           CASE WHEN a.days_exposition <= 30 THEN 'up_to_month'
             WHEN a.days_exposition <= 90 THEN 'up_to_quarter'
             WHEN a.days_exposition <= 180 THEN 'up_to_half_year'
             ELSE 'over_half_year' END AS bucket
    FROM clean c
    JOIN advertisement a ON a.id = c.id
    JOIN settlement_type t ON t.type_id = c.type_id
    WHERE t.type = 'город' AND a.days_exposition IS NOT NULL
)
SELECT
    region, rooms_group,
    count(*) FILTER (WHERE bucket = 'up_to_month') AS up_to_month,
    count(*) FILTER (WHERE bucket = 'up_to_quarter') AS up_to_quarter,
    count(*) FILTER (WHERE bucket = 'up_to_half_year') AS up_to_half_year,
    count(*) FILTER (WHERE bucket = 'over_half_year') AS over_half_year,
    count(*) AS total
FROM rows
GROUP BY region, rooms_group
