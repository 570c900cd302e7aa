-- Publications and removals of urban clean listings per calendar year and month.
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
    SELECT a.first_day_exposition AS published,
           a.first_day_exposition + CAST(floor(a.days_exposition) AS INTEGER) AS removed
    FROM clean c
    JOIN advertisement a ON a.id = c.id
    JOIN settlement_type t ON t.type_id = c.type_id
    WHERE t.type = 'город'
),
events AS (
    SELECT year(published) AS y, month(published) AS m, 1 AS pub, 0 AS rem FROM rows WHERE published IS NOT NULL
    UNION ALL
    SELECT year(removed), month(removed), 0, 1 FROM rows WHERE removed IS NOT NULL
)
SELECT CAST(y AS INTEGER) AS year, CAST(m AS INTEGER) AS month,
       CAST(sum(pub) AS BIGINT) AS publications, CAST(sum(rem) AS BIGINT) AS removals
FROM events
GROUP BY y, m
