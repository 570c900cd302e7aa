-- Each flats id with each validation rule it breaks.
SELECT id, 'flats_duplicate_id' AS "check" FROM flats WHERE id IN (SELECT id FROM flats GROUP BY id HAVING count(*) > 1)
UNION
SELECT id, 'flats_unknown_city' AS "check" FROM flats WHERE city_id IS NULL OR city_id NOT IN (SELECT city_id FROM city)
UNION
SELECT id, 'flats_unknown_type' AS "check" FROM flats WHERE type_id IS NULL OR type_id NOT IN (SELECT type_id FROM settlement_type)
UNION
SELECT id, 'flats_bad_area' AS "check" FROM flats WHERE total_area IS NULL OR total_area <= 0
UNION
SELECT id, 'flats_floor_above_total' AS "check" FROM flats WHERE floor > floors_total
UNION
SELECT id, 'flats_without_ad' AS "check" FROM flats WHERE id NOT IN (SELECT id FROM advertisement)
