SELECT guid, fetch_id, fetched_at, form_guid, slots[3] AS area, slots[5] AS service_type
FROM parsed_payloads
WHERE answers IS NOT NULL
QUALIFY fetch_id = max(fetch_id) OVER (PARTITION BY guid)
