SELECT l.guid, polled_at AS listed_at, count(fetch_id) AS fetches,
    first(fetch_id ORDER BY fetched_at, fetch_id) AS fetch_id,
    min(epoch_us(fetched_at) - epoch_us(polled_at)) // 1000 AS delay_ms,
    count(fetch_id) = 0 AS overdue
FROM first_listings l
LEFT JOIN activity_payloads p
    ON p.guid = l.guid AND fetched_at BETWEEN polled_at AND polled_at + INTERVAL 10 MINUTES
GROUP BY l.guid, polled_at
