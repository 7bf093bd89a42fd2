-- The new usage reports with their parent among old and new documents.
WITH folios AS (
    SELECT folio, document_id FROM erp_documents
    UNION ALL SELECT consecutive, document_id FROM new_requisitions
)
SELECT guid, seq, line_count,
    (SELECT min(document_id) FROM folios WHERE folio = slots[4]) AS document_id
FROM new_activities
WHERE kind = 'usage'
