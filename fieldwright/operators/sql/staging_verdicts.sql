-- Each guid's first payload as a staging row, or with the reason it cannot be one.
SELECT guid, slots[1] AS fecha, right(created_on_text, 4) AS hora, slots[3] AS area,
    slots[4] AS technician, slots[5] AS maintenance_type, slots[6] AS priority,
    slots[8] AS slot_7, slots[9] AS slot_8, slots[10] AS slot_9, slots[11] AS slot_10,
    slots[12] AS slot_11, slots[13] AS slot_12, slots[14] AS slot_13, slots[15] AS slot_14,
    slots[16] AS slot_15, fetch_id, created_on,
    CASE
        WHEN body IS NULL THEN 'malformed_json'
        WHEN payload_guid IS NULL OR created_on_text IS NULL OR NOT has_values THEN 'missing_field'
        WHEN coalesce(list_count(slots[1:6]) + list_count(slots[8:16]), 0) < 15 THEN 'missing_slot'
        WHEN created_on IS NULL THEN 'bad_timestamp'
    END AS reason
FROM first_payloads
