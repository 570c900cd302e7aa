-- Ads still open at least 365 days after publication on the extraction date.
SELECT
    a.id, y.city, a.first_day_exposition,
    CAST(DATE '2019-05-11' - a.first_day_exposition AS INTEGER) AS age_days,
    a.last_price
FROM advertisement a
LEFT JOIN flats f ON f.id = a.id
LEFT JOIN city y ON y.city_id = f.city_id
WHERE a.days_exposition IS NULL
  AND a.first_day_exposition IS NOT NULL
  AND DATE '2019-05-11' - a.first_day_exposition >= 365
