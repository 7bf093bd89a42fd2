WITH neighbours AS (
    SELECT polled_at AS silence_start, lead(polled_at) OVER (ORDER BY polled_at) AS silence_end
    FROM activity_feed
    GROUP BY polled_at
)
SELECT *, (epoch_us(silence_end) - epoch_us(silence_start)) // 1000 AS silence_ms,
    (
        SELECT count(*) FROM first_listings
        WHERE created_on > silence_start AND created_on < silence_end - INTERVAL 10 MINUTES
    ) AS uncovered
FROM neighbours
WHERE silence_end > silence_start + INTERVAL 10 MINUTES
