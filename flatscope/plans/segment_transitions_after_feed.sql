-- Clean urban listings by time-on-market state before and after the ad feed.
WITH limits AS (
    SELECT
        list_sort(list(total_area) FILTER (WHERE total_area IS NOT NULL))[CAST(ceil(0.99 * count(total_area)) AS BIGINT)] AS area_hi,
        list_sort(list(rooms) FILTER (WHERE rooms IS NOT NULL))[CAST(ceil(0.99 * count(rooms)) AS BIGINT)] AS rooms_hi,
        list_sort(list(balcony) FILTER (WHERE balcony IS NOT NULL))[CAST(ceil(0.99 * count(balcony)) AS BIGINT)] AS balcony_hi,
        list_sort(list(ceiling_height) FILTER (WHERE ceiling_height IS NOT NULL))[CAST(ceil(0.99 * count(ceiling_height)) AS BIGINT)] AS ceiling_hi,
        list_sort(list(ceiling_height) FILTER (WHERE ceiling_height IS NOT NULL))[CAST(ceil(0.01 * count(ceiling_height)) AS BIGINT)] AS ceiling_lo
    FROM flats
),
clean AS (
    SELECT f.*
    FROM flats f, limits l
    WHERE f.total_area < l.area_hi
      AND (f.rooms < l.rooms_hi OR f.rooms IS NULL)
      AND (f.balcony < l.balcony_hi OR f.balcony IS NULL)
      AND ((f.ceiling_height < l.ceiling_hi AND f.ceiling_height > l.ceiling_lo) OR f.ceiling_height IS NULL)
),
metro AS (SELECT min(city_id) AS metro_id FROM city WHERE city = 'Северград'),
known AS (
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
latest AS (
    SELECT * FROM valid
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY snapshot_at DESC, received_at DESC, snapshot_id DESC) = 1
),
rows AS (
    SELECT
        CASE WHEN c.city_id = (SELECT metro_id FROM metro) THEN 'metro' ELSE 'hinterland' END AS region,
        a.id IS NOT NULL AS had_ad,
        a.days_exposition AS days_before, a.last_price AS price_before,
        CASE WHEN m.id IS NOT NULL THEN m.days_exposition ELSE a.days_exposition END AS days_after,
        CASE WHEN m.id IS NOT NULL THEN m.last_price ELSE a.last_price END AS price_after
    FROM clean c
    JOIN settlement_type t ON t.type_id = c.type_id AND t.type = 'город'
    LEFT JOIN advertisement a ON a.id = c.id
    LEFT JOIN latest m ON m.id = c.id
    WHERE a.id IS NOT NULL OR m.id IS NOT NULL
)
SELECT
    region,
    CASE WHEN NOT had_ad THEN 'absent' WHEN days_before IS NULL THEN 'open' WHEN days_before <= 30 THEN 'up_to_month'
         WHEN days_before <= 90 THEN 'up_to_quarter' WHEN days_before <= 180 THEN 'up_to_half_year' ELSE 'over_half_year' END AS state_before,
    CASE WHEN days_after IS NULL THEN 'open' WHEN days_after <= 30 THEN 'up_to_month'
         WHEN days_after <= 90 THEN 'up_to_quarter' WHEN days_after <= 180 THEN 'up_to_half_year' ELSE 'over_half_year' END AS state_after,
    count(*) AS listings,
    count(*) FILTER (price_before <> price_after) AS repriced
FROM rows
GROUP BY ALL
