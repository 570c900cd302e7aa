-- Rows breaking each key and reference rule of the listing tables.
SELECT 'flats_duplicate_id' AS "check", 'flats' AS table_name,
       (SELECT count(*) FROM flats WHERE id IN (SELECT id FROM flats GROUP BY id HAVING count(*) > 1)) AS bad_rows
UNION ALL
SELECT 'flats_unknown_city', 'flats',
       (SELECT count(*) FROM flats WHERE city_id IS NULL OR city_id NOT IN (SELECT city_id FROM city))
UNION ALL
SELECT 'flats_unknown_type', 'flats',
       (SELECT count(*) FROM flats WHERE type_id IS NULL OR type_id NOT IN (SELECT type_id FROM settlement_type))
UNION ALL
SELECT 'flats_bad_area', 'flats',
       (SELECT count(*) FROM flats WHERE total_area IS NULL OR total_area <= 0)
UNION ALL
SELECT 'flats_floor_above_total', 'flats',
       (SELECT count(*) FROM flats WHERE floor > floors_total)
UNION ALL
SELECT 'flats_without_ad', 'flats',
       (SELECT count(*) FROM flats WHERE id NOT IN (SELECT id FROM advertisement))
UNION ALL
SELECT 'ad_without_flat', 'advertisement',
       (SELECT count(*) FROM advertisement WHERE id NOT IN (SELECT id FROM flats))
UNION ALL
SELECT 'ad_missing_date', 'advertisement',
       (SELECT count(*) FROM advertisement WHERE first_day_exposition IS NULL)
UNION ALL
SELECT 'ad_bad_price', 'advertisement',
       (SELECT count(*) FROM advertisement WHERE last_price IS NULL OR last_price <= 0)
