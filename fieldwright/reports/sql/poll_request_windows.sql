SELECT polled_at, strftime(polled_at - INTERVAL 10 MINUTES, '%Y-%m-%d %H:%M:%S') AS from_text,
    strftime(polled_at, '%Y-%m-%d %H:%M:%S') AS to_text,
    right(from_text, 8) || ' | ' || right(to_text, 8) AS label, count(*) AS entries,
    count(*) FILTER (seq IN (SELECT seq FROM first_listings)) AS new_entries,
    count(*) FILTER (
        date_trunc('second', created_on) NOT BETWEEN
            date_trunc('second', polled_at) - INTERVAL 10 MINUTES AND polled_at
    ) AS outside_window
FROM activity_feed
GROUP BY polled_at
