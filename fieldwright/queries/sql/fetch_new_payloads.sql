SELECT guid, seq, consecutive,
    CASE WHEN fetch_id IS NULL THEN 'not_found' WHEN body IS NULL THEN 'unreadable' ELSE 'ok' END
        AS status,
    strlen(payload)::INTEGER AS payload_bytes, form_guid, len(answers)::INTEGER AS slot_count,
    p.created_on
FROM first_listings LEFT JOIN first_payloads p USING (guid)
ANTI JOIN erp_documents ON activity_guid = guid
