-- Each requisition with the time of its first delivery that is not backdated.
SELECT coalesce(cost_center, '(none)') AS cost_center,
    coalesce(is_emergency = 1, false) AS emergency, created_on,
    (
        SELECT min(d.created_on) FROM erp_documents d
        WHERE d.document_type_id = 41 AND d.source_document_id = r.document_id
            AND d.created_on >= r.created_on
    ) AS delivered_on
FROM requisitions r
