WITH entries AS (
    SELECT polled_at, guid, consecutive,
        row_number() OVER (PARTITION BY polled_at ORDER BY response_id, position)::INTEGER AS position
    FROM polled_entries
)
SELECT polled_at, position, guid, consecutive, strlen(payload)::INTEGER AS payload_bytes,
    location_guid, cost_center,
    (SELECT count(*) FROM service_faults f
     WHERE endpoint IN ('login', 'list') AND f.polled_at = e.polled_at) AS poll_failures,
    (SELECT count(*) FROM service_faults
     WHERE endpoint = 'detail' AND subject = e.guid) AS detail_failures,
    (SELECT count(*) FROM service_faults
     WHERE endpoint = 'location' AND subject = p.location_guid) AS location_failures
FROM entries e
LEFT JOIN first_payloads p USING (guid)
LEFT JOIN site_cost_centers USING (location_guid)
