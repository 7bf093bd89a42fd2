WITH forms AS (
    SELECT *,
        (SELECT coalesce(min(contact_id), 0) FROM erp_contacts WHERE contact_name = slots[4])
            AS contact_id
    FROM judged_activities
    WHERE status = 'valid' AND kind = 'requisition'
), compared AS (
    SELECT document_id, activity_guid,
        unnest(['folio', 'contact_id', 'comments', 'cost_center', 'is_emergency', 'ticket'])
            AS field,
        unnest([folio, r.contact_id::VARCHAR, comments, r.cost_center, is_emergency::VARCHAR,
            ticket]) AS stored_value,
        unnest([consecutive, f.contact_id::VARCHAR, slots[9], f.cost_center,
            if(slots[5] = 'Emergencia', '1', '0'), slots[6]]) AS form_value
    FROM requisitions r JOIN forms f ON guid = activity_guid
)
SELECT * FROM compared WHERE stored_value IS DISTINCT FROM form_value
