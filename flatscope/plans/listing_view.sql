-- One wide row per advertised flat, with the type and place names looked up.
SELECT
    f.id, f.city_id, y.city, f.type_id, t.type, f.total_area, f.rooms, f.balcony, f.ceiling_height,
    f.floor, f.floors_total, a.first_day_exposition, a.days_exposition, a.last_price
FROM flats f
JOIN advertisement a ON a.id = f.id
LEFT JOIN settlement_type t ON t.type_id = f.type_id
LEFT JOIN city y ON y.city_id = f.city_id
