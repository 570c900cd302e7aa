-- Messages, late messages and the largest lag per UTC arrival day; copies of a
-- message count once.
WITH unique_messages AS (
    SELECT DISTINCT snapshot_id, snapshot_at, received_at FROM ad_snapshots
)
SELECT
    CAST(timezone('UTC', received_at) AS DATE) AS arrival_day,
    count(*) AS messages,
    count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(snapshot_at) > 86400000000) AS late_messages,
    max(CAST(floor(CAST(epoch_us(received_at) - epoch_us(snapshot_at) AS DOUBLE) / 1000000) AS BIGINT))
        AS max_lag_seconds
FROM unique_messages
GROUP BY 1
