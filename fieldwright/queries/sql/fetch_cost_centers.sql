SELECT p.location_guid, count(*) AS activities,
    CASE WHEN s.location_guid IS NULL THEN 'unknown'
        WHEN cost_center IS NULL THEN 'unreadable' ELSE 'ok' END AS status,
    cost_center
FROM first_payloads p LEFT JOIN site_cost_centers s ON s.location_guid = p.location_guid
WHERE p.location_guid IS NOT NULL
GROUP BY ALL
