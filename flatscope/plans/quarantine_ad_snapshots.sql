-- Invalid feed messages, one row per snapshot_id, with the first rule broken.
WITH known AS (
    SELECT id FROM flats
    UNION
    SELECT id FROM advertisement
),
checked AS (
    SELECT DISTINCT
        s.snapshot_id,
        CASE WHEN s.id IS NULL THEN 'missing_id'
             WHEN s.id NOT IN (SELECT id FROM known) THEN 'unknown_id'
             WHEN s.snapshot_at IS NULL THEN 'missing_snapshot_at'
             WHEN s.last_price IS NULL OR s.last_price <= 0 THEN 'bad_price'
             WHEN s.days_exposition < 0 THEN 'negative_duration'
             WHEN s.first_day_exposition IS NULL
                  OR s.first_day_exposition > CAST(timezone('UTC', s.snapshot_at) AS DATE) THEN 'bad_publication'
        END AS reason
    FROM ad_snapshots s
)
SELECT snapshot_id, reason
FROM checked
WHERE reason IS NOT NULL
