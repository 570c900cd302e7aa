-- Region, time-on-market bucket, removal date and unrounded unit price of every
-- advertised flat, untrimmed.
WITH metro AS (SELECT min(city_id) AS metro_id FROM city WHERE city = 'Северград')
SELECT
    f.id,
    CASE WHEN f.city_id = (SELECT metro_id FROM metro) THEN 'metro' ELSE 'hinterland' END AS region,
    CASE WHEN a.days_exposition <= 30 THEN 'up_to_month'
         WHEN a.days_exposition <= 90 THEN 'up_to_quarter'
         WHEN a.days_exposition <= 180 THEN 'up_to_half_year'
         ELSE 'over_half_year' END AS activity_category,
    a.first_day_exposition + CAST(floor(a.days_exposition) AS INTEGER) AS removal_date,
    a.last_price / f.total_area AS unit_price
FROM flats f
JOIN advertisement a ON a.id = f.id
