-- Kaplan-Meier share of clean listings still unsold after each sale day, per
-- region; open ads are censored at their age on 2019-05-11.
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
           a.days_exposition IS NOT NULL AS closed,
           CASE WHEN a.days_exposition IS NOT NULL THEN CAST(floor(a.days_exposition) AS INTEGER)
                ELSE DATE '2019-05-11' - a.first_day_exposition END AS t
    FROM clean c
    JOIN advertisement a ON a.id = c.id
    WHERE a.first_day_exposition IS NOT NULL
),
per_day AS (
    SELECT region, t AS day, count(*) AS n, count(*) FILTER (WHERE closed) AS sold
    FROM rows
    GROUP BY region, t
),
risk AS (
    SELECT region, day, sold,
           sum(n) OVER (PARTITION BY region ORDER BY day DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
               AS at_risk
    FROM per_day
),
events AS (
    SELECT region, day, CAST(at_risk AS BIGINT) AS at_risk, sold,
           1.0 - CAST(sold AS DOUBLE) / CAST(at_risk AS DOUBLE) AS factor
    FROM risk
    WHERE sold > 0
)
SELECT
    region, CAST(day AS INTEGER) AS day, at_risk, sold,
    list_reduce(list(factor) OVER (PARTITION BY region ORDER BY day
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                lambda x, y: x * y) AS survival
FROM events
