WITH memberships AS (
    SELECT visible_at,
        time_bucket(INTERVAL 30 SECONDS, created_on) - unnest(range(20)) * INTERVAL 30 SECONDS
            AS window_start
    FROM first_listings
    WHERE created_on IS NOT NULL
)
SELECT window_start, window_start + INTERVAL 10 MINUTES AS window_end, count(*) AS activities,
    count(*) FILTER (visible_at <= window_start + INTERVAL 10 MINUTES) AS visible
FROM memberships
GROUP BY window_start
