-- Publications, removals, net change and running open count per place name
-- and calendar month.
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
    SELECT y.city, a.first_day_exposition AS published,
           a.first_day_exposition + CAST(floor(a.days_exposition) AS INTEGER) AS removed
    FROM clean c
    JOIN advertisement a ON a.id = c.id
    JOIN city y ON y.city_id = c.city_id
    WHERE y.city IS NOT NULL AND a.first_day_exposition IS NOT NULL
),
events AS (
    SELECT city, CAST(date_trunc('month', published) AS DATE) AS m, 1 AS pub, 0 AS rem FROM rows
    UNION ALL
    SELECT city, CAST(date_trunc('month', removed) AS DATE), 0, 1 FROM rows WHERE removed IS NOT NULL
),
monthly AS (
    SELECT city, m, CAST(sum(pub) AS BIGINT) AS publications, CAST(sum(rem) AS BIGINT) AS removals
    FROM events
    GROUP BY city, m
)
SELECT
    city, m AS month_start, publications, removals, publications - removals AS net,
    CAST(sum(publications - removals) OVER (
        PARTITION BY city ORDER BY m ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
        AS cumulative_open
FROM monthly
