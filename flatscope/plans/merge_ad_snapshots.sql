-- The advertisement table upserted with the winning valid message of every
-- listing: latest snapshot_at, then latest received_at, then largest
-- snapshot_id. Listings without a message keep their row and a null updated_at.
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
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY id ORDER BY snapshot_at DESC, received_at DESC, snapshot_id DESC) AS rn
    FROM valid
),
win AS (SELECT * FROM ranked WHERE rn = 1)
SELECT
    coalesce(a.id, w.id) AS id,
    CASE WHEN w.id IS NOT NULL THEN w.first_day_exposition ELSE a.first_day_exposition END AS first_day_exposition,
    CASE WHEN w.id IS NOT NULL THEN w.days_exposition ELSE a.days_exposition END AS days_exposition,
    CASE WHEN w.id IS NOT NULL THEN w.last_price ELSE a.last_price END AS last_price,
    w.snapshot_at AS updated_at
FROM advertisement a
FULL OUTER JOIN win w ON a.id = w.id
