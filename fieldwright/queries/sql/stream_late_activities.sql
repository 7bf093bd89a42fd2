SELECT guid,
    time_bucket(INTERVAL 30 SECONDS, visible_at - INTERVAL 1 MICROSECOND) + INTERVAL 30 SECONDS
        AS first_tick,
    CASE WHEN created_on IS NULL OR visible_at IS NULL THEN 'unknown'
        WHEN first_tick > created_on + INTERVAL 10 MINUTES THEN 'late' ELSE 'on_time' END AS status,
    CASE WHEN status = 'late'
        THEN (epoch_us(first_tick) - epoch_us(created_on)) // 1000 - 600000 END AS late_by_ms
FROM first_listings
