-- Valid feed messages, one row per snapshot_id, times as UTC wall-clock values: a known listing, a snapshot
-- time, a positive price, no negative duration, and a publication date not
-- after the UTC date of the snapshot. Copies of a message collapse.
WITH known AS (
    SELECT id FROM flats
    UNION
    SELECT id FROM advertisement
)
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
