WITH newest AS (
    SELECT *, count(*) OVER (PARTITION BY guid) AS fetches
    FROM judged_payloads
    QUALIFY fetch_id = max(fetch_id) OVER (PARTITION BY guid)
)
SELECT guid, a.reason AS first_reason, coalesce(fetches, 0) AS fetches, fetch_id,
    coalesce(replace(n.status, 'valid', 'released'), 'rejected') AS status,
    if(fetch_id IS NULL, a.reason, n.reason) AS reason
FROM judged_activities a LEFT JOIN newest n USING (guid)
WHERE a.status = 'rejected'
