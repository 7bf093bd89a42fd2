SELECT s.* EXCLUDE (fetch_id, created_on, reason)
FROM staging_verdicts s
SEMI JOIN polled_entries e
    ON e.guid = s.guid AND created_on >= polled_at - INTERVAL 10 MINUTES AND created_on < polled_at
WHERE reason IS NULL
