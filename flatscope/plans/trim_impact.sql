-- Flats failing each outlier rule, and those failing that rule alone.
WITH limits AS (
    SELECT
        list_sort(list(total_area) FILTER (WHERE total_area IS NOT NULL))[CAST(ceil(0.99 * count(total_area)) AS BIGINT)] AS area_hi,
        list_sort(list(rooms) FILTER (WHERE rooms IS NOT NULL))[CAST(ceil(0.99 * count(rooms)) AS BIGINT)] AS rooms_hi,
        list_sort(list(balcony) FILTER (WHERE balcony IS NOT NULL))[CAST(ceil(0.99 * count(balcony)) AS BIGINT)] AS balcony_hi,
        list_sort(list(ceiling_height) FILTER (WHERE ceiling_height IS NOT NULL))[CAST(ceil(0.99 * count(ceiling_height)) AS BIGINT)] AS ceiling_hi,
        list_sort(list(ceiling_height) FILTER (WHERE ceiling_height IS NOT NULL))[CAST(ceil(0.01 * count(ceiling_height)) AS BIGINT)] AS ceiling_lo
    FROM flats
),
flags AS (
    SELECT
        (f.total_area IS NULL OR coalesce(f.total_area >= l.area_hi, false)) AS fa,
        coalesce(f.rooms >= l.rooms_hi, false) AS fr,
        coalesce(f.balcony >= l.balcony_hi, false) AS fb,
        coalesce(f.ceiling_height >= l.ceiling_hi, false) AS fh,
        coalesce(f.ceiling_height <= l.ceiling_lo, false) AS fl
    FROM flats f, limits l
)
SELECT 'total_area' AS rule, CAST((SELECT area_hi FROM limits) AS DOUBLE) AS bound,
       count(*) FILTER (WHERE fa) AS failing,
       count(*) FILTER (WHERE fa AND NOT (fr OR fb OR fh OR fl)) AS only_rule
FROM flags
UNION ALL
SELECT 'rooms', CAST((SELECT rooms_hi FROM limits) AS DOUBLE),
       count(*) FILTER (WHERE fr), count(*) FILTER (WHERE fr AND NOT (fa OR fb OR fh OR fl))
FROM flags
UNION ALL
SELECT 'balcony', CAST((SELECT balcony_hi FROM limits) AS DOUBLE),
       count(*) FILTER (WHERE fb), count(*) FILTER (WHERE fb AND NOT (fa OR fr OR fh OR fl))
FROM flags
UNION ALL
SELECT 'ceiling_high', CAST((SELECT ceiling_hi FROM limits) AS DOUBLE),
       count(*) FILTER (WHERE fh), count(*) FILTER (WHERE fh AND NOT (fa OR fr OR fb OR fl))
FROM flags
UNION ALL
SELECT 'ceiling_low', CAST((SELECT ceiling_lo FROM limits) AS DOUBLE),
       count(*) FILTER (WHERE fl), count(*) FILTER (WHERE fl AND NOT (fa OR fr OR fb OR fh))
FROM flags
