-- Every version of every ad: the extracted row first, then the valid feed
-- messages by snapshot time, arrival time and message id.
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
versions AS (
    SELECT id, 0 AS src, TIMESTAMP '2019-05-11 03:00:00' AS valid_from, CAST(NULL AS TIMESTAMP) AS received_at,
           CAST(NULL AS BIGINT) AS snapshot_id, first_day_exposition, days_exposition, last_price
    FROM advertisement
    UNION ALL
    SELECT id, 1, snapshot_at, received_at, snapshot_id, first_day_exposition, days_exposition, last_price
    FROM valid
)
SELECT
    id,
    CAST(row_number() OVER w - 1 AS INTEGER) AS version,
    valid_from,
    lead(valid_from) OVER w AS valid_to,
    first_day_exposition, days_exposition, last_price,
    lead(valid_from) OVER w IS NULL AS is_current
FROM versions
WINDOW w AS (PARTITION BY id ORDER BY src, valid_from, received_at, snapshot_id)
