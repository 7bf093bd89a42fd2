WITH registered AS (
    SELECT activity_guid AS guid, min(document_id) AS carrier FROM erp_documents GROUP BY ALL
)
SELECT guid, a.seq, a.listings,
    CASE WHEN carrier IS NOT NULL THEN 'registered'
        WHEN a.status <> 'valid' THEN a.status
        WHEN coalesce(n.document_id, r.document_id) IS NULL THEN 'orphan'
        ELSE 'applied' END AS status,
    CASE WHEN carrier IS NULL THEN a.reason END AS reason,
    coalesce(carrier, n.document_id, r.document_id) AS document_id
FROM judged_activities a
LEFT JOIN registered USING (guid)
LEFT JOIN new_requisitions n USING (guid)
LEFT JOIN synced_reports r USING (guid)
