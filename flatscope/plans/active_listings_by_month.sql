-- Listings on the market at each month end from 2014-11 to 2019-05, with the
-- month's new and removed listings, per region; untrimmed.
WITH metro AS (SELECT min(city_id) AS metro_id FROM city WHERE city = 'Северград'),
rows AS (
    SELECT CASE WHEN f.city_id = (SELECT metro_id FROM metro) THEN 'metro' ELSE 'hinterland' END AS region, a.first_day_exposition AS published,
           a.first_day_exposition + CAST(floor(a.days_exposition) AS INTEGER) AS removed
    FROM flats f
    JOIN advertisement a ON a.id = f.id
    WHERE a.first_day_exposition IS NOT NULL
),
months AS (
    SELECT CAST(m AS DATE) AS m
    FROM generate_series(TIMESTAMP '2014-11-01', TIMESTAMP '2019-05-01', INTERVAL 1 MONTH) t(m)
),
grid AS (
    SELECT r.region, m.m, CAST(m.m + INTERVAL 1 MONTH - INTERVAL 1 DAY AS DATE) AS month_end
    FROM (SELECT unnest(['metro', 'hinterland']) AS region) r, months m
)
SELECT
    g.region, g.month_end,
    (SELECT count(*) FROM rows x WHERE x.region = g.region AND x.published <= g.month_end
        AND (x.removed IS NULL OR x.removed > g.month_end)) AS active,
    (SELECT count(*) FROM rows x WHERE x.region = g.region
        AND CAST(date_trunc('month', x.published) AS DATE) = g.m) AS new_listings,
    (SELECT count(*) FROM rows x WHERE x.region = g.region AND x.removed IS NOT NULL
        AND CAST(date_trunc('month', x.removed) AS DATE) = g.m) AS removed
FROM grid g
