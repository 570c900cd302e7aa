-- Lower medians of rooms, balconies, floor and area per place code, untrimmed.
SELECT
    city_id,
    count(*) AS listings,
    CAST(list_sort(list(rooms) FILTER (WHERE rooms IS NOT NULL))[CAST(ceil(0.5 * count(rooms)) AS BIGINT)] AS INTEGER) AS rooms_median,
    list_sort(list(balcony) FILTER (WHERE balcony IS NOT NULL))[CAST(ceil(0.5 * count(balcony)) AS BIGINT)] AS balcony_median,
    CAST(list_sort(list(floor) FILTER (WHERE floor IS NOT NULL))[CAST(ceil(0.5 * count(floor)) AS BIGINT)] AS INTEGER) AS floor_median,
    list_sort(list(total_area) FILTER (WHERE total_area IS NOT NULL))[CAST(ceil(0.5 * count(total_area)) AS BIGINT)] AS total_area_median
FROM flats
GROUP BY city_id
