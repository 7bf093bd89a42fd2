WITH parents AS (
    SELECT consecutive AS parent_folio, min(seq) AS parent_seq, arg_min(polled_at, seq) AS parent_at
    FROM new_requisitions GROUP BY ALL
), reports AS (
    SELECT guid, seq, parent_folio, candidates, polled_at AS arrived_at
    FROM match_usage_reports JOIN first_listings USING (guid, seq)
), judged AS (
    SELECT guid, parent_folio, arrived_at, parent_at,
        CASE WHEN candidates > 0 OR parent_seq < seq THEN 'ready'
            WHEN parent_at <= arrived_at + INTERVAL 10 MINUTES THEN 'retried'
            WHEN (SELECT max(polled_at) FROM activity_feed) > arrived_at + INTERVAL 10 MINUTES
                THEN 'expired'
            ELSE 'pending' END AS status
    FROM reports LEFT JOIN parents USING (parent_folio)
)
SELECT * EXCLUDE (parent_at),
    CASE status WHEN 'ready' THEN arrived_at WHEN 'retried' THEN parent_at END AS matched_at
FROM judged
