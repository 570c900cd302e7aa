-- Ads of the same flat whose previous ad had ended: days off the market and price change.
WITH ads AS (
    SELECT f.*, a.first_day_exposition, a.last_price,
           a.first_day_exposition + CAST(floor(a.days_exposition) AS INTEGER) AS removed
    FROM flats f JOIN advertisement a ON a.id = f.id
    WHERE a.first_day_exposition IS NOT NULL
      AND (f.living_area IS NOT NULL)::INT + (f.kitchen_area IS NOT NULL)::INT + (f.ceiling_height IS NOT NULL)::INT
          + (f.balcony IS NOT NULL)::INT + (f.airports_nearest IS NOT NULL)::INT >= 2
),
ordered AS (
    SELECT id, first_day_exposition AS relisted_on, last_price,
           lag(id) OVER same_flat AS previous_id,
           lag(removed) OVER same_flat AS removed_on,
           lag(last_price) OVER same_flat AS previous_price
    FROM ads
    WINDOW same_flat AS (
        PARTITION BY city_id, type_id, total_area, rooms, ceiling_height, floors_total, living_area, floor,
            is_apartment, open_plan, kitchen_area, balcony, airports_nearest, parks_around3000, ponds_around3000
        ORDER BY first_day_exposition, id)
)
SELECT id, previous_id, CAST(removed_on AS DATE) AS removed_on, relisted_on,
       CAST(date_diff('day', removed_on, relisted_on) AS INTEGER) AS gap_days,
       CASE WHEN previous_price > 0 THEN 100 * (last_price / previous_price - 1) END AS price_change_pct
FROM ordered
WHERE removed_on <= relisted_on
