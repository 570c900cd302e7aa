-- Open listings that closed within 60 days, by region and by how far their price had been cut before.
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
at_start AS (
    SELECT * FROM valid WHERE snapshot_at <= TIMESTAMP '2019-06-10 03:00:00'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY snapshot_at DESC, received_at DESC, snapshot_id DESC) = 1
),
at_end AS (
    SELECT * FROM valid WHERE snapshot_at <= TIMESTAMP '2019-08-09 03:00:00'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY snapshot_at DESC, received_at DESC, snapshot_id DESC) = 1
),
listings AS (
    SELECT CASE WHEN f.city_id = (SELECT min(city_id) FROM city WHERE city = 'Северград') THEN 'metro' ELSE 'hinterland' END AS region,
           CAST(a.last_price AS DECIMAL(18, 3)) AS old,
           CAST(coalesce(s.last_price, a.last_price) AS DECIMAL(18, 3)) AS new,
           e.days_exposition IS NOT NULL AS closed
    FROM flats f
    JOIN advertisement a ON a.id = f.id AND a.days_exposition IS NULL AND a.last_price > 0
    LEFT JOIN at_start s ON s.id = f.id
    LEFT JOIN at_end e ON e.id = f.id
    WHERE s.days_exposition IS NULL
)
SELECT region,
       CASE WHEN new >= old THEN 'no_cut' WHEN new * 100 <= old * 90 THEN '10_plus'
            WHEN new * 100 <= old * 95 THEN '5_to_10' ELSE 'under_5' END AS cut,
       count(*) AS listings,
       count(*) FILTER (closed) AS closed,
       CAST((20000 * count(*) FILTER (closed) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS closed_share
FROM listings
GROUP BY ALL
