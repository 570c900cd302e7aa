-- Valid feed messages, listings touched and closing messages per UTC day of the
-- snapshot and place name.
WITH known AS (
    SELECT id FROM flats
    UNION
    SELECT id FROM advertisement
),
valid AS (
    SELECT DISTINCT
        s.snapshot_id, s.id, s.first_day_exposition, s.days_exposition, s.last_price,
        timezone('UTC', s.snapshot_at) AS snapshot_at, timezone('UTC', s.received_at) AS received_at
    FROM ad_snapshots s
    WHERE s.id IS NOT NULL
      AND s.id IN (SELECT id FROM known)
      AND s.snapshot_at IS NOT NULL
      AND s.last_price IS NOT NULL AND s.last_price > 0
      AND (s.days_exposition IS NULL OR s.days_exposition >= 0)
      AND s.first_day_exposition IS NOT NULL
      AND s.first_day_exposition <= CAST(timezone('UTC', s.snapshot_at) AS DATE)
)
SELECT
    CAST(v.snapshot_at AS DATE) AS day, y.city,
    count(DISTINCT v.snapshot_id) AS messages,
    count(DISTINCT v.id) AS listings,
    count(v.days_exposition) AS closing
FROM valid v
LEFT JOIN flats f ON f.id = v.id
LEFT JOIN city y ON y.city_id = f.city_id
GROUP BY 1, 2
