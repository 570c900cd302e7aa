-- Exact discrete percentiles of total area per place code, untrimmed.
SELECT
    city_id,
    count(total_area) AS areas,
    list_sort(list(total_area) FILTER (WHERE total_area IS NOT NULL))[CAST(ceil(0.01 * count(total_area)) AS BIGINT)] AS p01,
    list_sort(list(total_area) FILTER (WHERE total_area IS NOT NULL))[CAST(ceil(0.25 * count(total_area)) AS BIGINT)] AS p25,
    list_sort(list(total_area) FILTER (WHERE total_area IS NOT NULL))[CAST(ceil(0.5 * count(total_area)) AS BIGINT)] AS p50,
    list_sort(list(total_area) FILTER (WHERE total_area IS NOT NULL))[CAST(ceil(0.75 * count(total_area)) AS BIGINT)] AS p75,
    list_sort(list(total_area) FILTER (WHERE total_area IS NOT NULL))[CAST(ceil(0.99 * count(total_area)) AS BIGINT)] AS p99
FROM flats
GROUP BY city_id
