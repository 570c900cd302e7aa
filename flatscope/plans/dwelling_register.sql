-- One row per flat over its repeated ads, with the days on which any of them was active before 2019-05-11.
WITH listings AS (
    SELECT f.*, a.first_day_exposition AS first_day, a.days_exposition, a.last_price,
           CASE WHEN (living_area IS NOT NULL)::INT + (kitchen_area IS NOT NULL)::INT + (ceiling_height IS NOT NULL)::INT
                     + (balcony IS NOT NULL)::INT + (airports_nearest IS NOT NULL)::INT >= 2 THEN NULL ELSE f.id END AS alone
    FROM flats f JOIN advertisement a ON a.id = f.id
    WHERE a.first_day_exposition IS NOT NULL
),
flats_of AS (
    SELECT min(id) OVER same AS flat, id, first_day, days_exposition, last_price
    FROM listings
    WINDOW same AS (PARTITION BY city_id, type_id, total_area, rooms, ceiling_height, floors_total, living_area, floor, is_apartment,
                    open_plan, kitchen_area, balcony, airports_nearest, parks_around3000, ponds_around3000, alone)
),
days AS (
    SELECT flat, count(DISTINCT day) AS days_on_market
    FROM (SELECT flat, unnest(generate_series(first_day, least(
                     CASE WHEN days_exposition IS NULL THEN DATE '2019-05-11' ELSE first_day + CAST(floor(days_exposition) AS INTEGER) END,
                     DATE '2019-05-11') - 1, INTERVAL 1 DAY)) AS day
          FROM flats_of)
    GROUP BY flat
),
ends AS (
    SELECT flat, arg_min(id, (first_day, id)) AS first_id, arg_max(id, (first_day, id)) AS last_id, count(*) AS ads,
           min(first_day) AS first_published, bool_or(days_exposition IS NULL) AS is_open
    FROM flats_of GROUP BY flat
)
SELECT e.first_id, e.last_id, e.ads, e.first_published, e.is_open, CAST(coalesce(d.days_on_market, 0) AS INTEGER) AS days_on_market,
       CASE WHEN a.last_price > 0 THEN 100 * (b.last_price / a.last_price - 1) END AS price_change_pct
FROM ends e
JOIN advertisement a ON a.id = e.first_id
JOIN advertisement b ON b.id = e.last_id
LEFT JOIN days d ON d.flat = e.flat
