-- Each listed activity with the verdict on its first payload.
WITH verdicts AS (
    SELECT * FROM judged_payloads QUALIFY fetch_id = min(fetch_id) OVER (PARTITION BY guid)
)
SELECT guid, seq, polled_at, consecutive, listings, kind, has_pay_type, slots, cost_center,
    line_count, if(fetch_id IS NULL, 'malformed_json', reason) AS reason,
    coalesce(status, 'rejected') AS status
FROM first_listings LEFT JOIN verdicts USING (guid)
