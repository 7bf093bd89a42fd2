-- The new requisitions with their document ids and technicians.
WITH ids AS (
    SELECT document_id FROM erp_documents
    UNION ALL SELECT document_id FROM erp_document_ext
    UNION ALL SELECT document_id FROM erp_document_fiscal
    UNION ALL SELECT document_id FROM erp_document_items
)
SELECT *,
    (SELECT coalesce(max(document_id), 0) FROM ids) + row_number() OVER (ORDER BY seq)
        AS document_id,
    (SELECT coalesce(min(contact_id), 0) FROM erp_contacts WHERE contact_name = slots[4])
        AS contact_id,
    (slots[5] = 'Emergencia')::INTEGER AS is_emergency
FROM new_activities
WHERE kind = 'requisition'
