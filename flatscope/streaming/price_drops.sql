-- Feed messages about open ads whose price is lower than in the version just before.
WITH known AS (
    SELECT id FROM flats
    UNION
    SELECT id FROM advertisement
),
valid AS (
    SELECT DISTINCT
        s.snapshot_id, s.id, s.days_exposition, s.last_price,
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
versions AS (
    SELECT id, 0 AS src, CAST(NULL AS TIMESTAMP) AS snapshot_at, CAST(NULL AS TIMESTAMP) AS received_at,
           CAST(NULL AS BIGINT) AS snapshot_id, days_exposition, last_price
    FROM advertisement
    UNION ALL
    SELECT id, 1, snapshot_at, received_at, snapshot_id, days_exposition, last_price FROM valid
),
compared AS (
    SELECT *, lag(last_price) OVER (PARTITION BY id ORDER BY src, snapshot_at, received_at, snapshot_id) AS old_price
    FROM versions
)
SELECT snapshot_id, id, snapshot_at, old_price, last_price AS new_price
FROM compared
WHERE src = 1 AND days_exposition IS NULL AND last_price < old_price
