WITH polls AS (
    SELECT guid, lookback_minutes, first_tick, created_on,
        -- The polls from the creation up to the end of the lookback, one for every 30 seconds.
        generate_series(time_bucket(INTERVAL 30 SECONDS, created_on),
            created_on + lookback_minutes * INTERVAL 1 MINUTE, INTERVAL 30 SECONDS) AS ticks
    FROM (
        SELECT *, unnest([1, 2, 5, 10, 20, 30, 60, 120]) AS lookback_minutes
        FROM first_listings JOIN stream_late_activities USING (guid)
        WHERE status <> 'unknown'
    )
), seen AS (
    SELECT lookback_minutes,
        len([tick FOR tick IN ticks IF tick >= greatest(first_tick, created_on)]) AS times
    FROM polls
)
SELECT lookback_minutes, count(*) AS activities, count(*) FILTER (times = 0) AS missed,
    sum(times)::BIGINT AS listings
FROM seen
GROUP BY lookback_minutes
