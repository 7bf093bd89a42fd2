WITH emergencies AS (
    SELECT guid, fetch_id, fetched_at, cost_center
    FROM first_payloads JOIN form_catalog USING (form_guid)
    LEFT JOIN site_cost_centers USING (location_guid)
    WHERE kind = 'requisition' AND slots[5] = 'Emergencia'
)
SELECT e.guid, e.fetched_at, e.cost_center, count(*) AS recent, count(*) >= 3 AS escalate
FROM emergencies e
LEFT JOIN emergencies other
    ON other.cost_center = e.cost_center AND other.fetch_id <= e.fetch_id
    AND other.fetched_at BETWEEN e.fetched_at - INTERVAL 24 HOURS AND e.fetched_at
GROUP BY ALL
