-- Every fetch with its form, its answers and the verdict on its payload.
WITH line_checks AS (
    SELECT fetch_id, count(*) AS line_count,
        bool_or(product_name IS NULL OR quantity_text IS NULL
            OR (kind = 'requisition' AND unit IS NULL)) AS lacks_cell,
        bool_or(quantity IS NULL) AS lacks_quantity
    FROM payload_lines
    GROUP BY fetch_id
)
SELECT guid, fetch_id, kind, has_pay_type, slots, cost_center,
    coalesce(line_count, 0)::INTEGER AS line_count,
    CASE
        WHEN p.form_guid IS NOT NULL AND kind IS NULL THEN NULL
        WHEN body IS NULL THEN 'malformed_json'
        WHEN p.form_guid IS NULL OR NOT has_values
            OR (kind = 'requisition' AND p.location_guid IS NULL)
            OR (kind = 'usage' AND payload_guid IS NULL) THEN 'missing_field'
        WHEN slots[4] IS NULL OR slots[items_slot + 1] IS NULL
            OR (kind = 'requisition' AND (slots[5] || slots[6] || slots[9]) IS NULL)
            THEN 'missing_slot'
        WHEN json_type(answers[items_slot + 1], '$.Value') <> 'ARRAY' OR lacks_cell THEN 'bad_lines'
        WHEN lacks_quantity THEN 'bad_quantity'
        WHEN kind = 'requisition' AND cost_center IS NULL THEN 'missing_location'
    END AS reason,
    CASE WHEN reason IS NOT NULL THEN 'rejected' WHEN kind IS NULL THEN 'ignored' ELSE 'valid' END
        AS status
FROM parsed_payloads p
LEFT JOIN line_checks USING (fetch_id)
LEFT JOIN form_catalog f ON f.form_guid = p.form_guid
LEFT JOIN site_cost_centers s ON s.location_guid = p.location_guid
