WITH deliveries AS (
    SELECT document_id, source_document_id AS parent FROM erp_documents
    WHERE document_type_id = 41 AND source_document_id IN (SELECT document_id FROM requisitions)
), asked AS (
    SELECT document_id, description, sum(qty_requested) AS total FROM erp_document_items
    WHERE document_id IN (SELECT parent FROM deliveries) GROUP BY ALL
), received AS (
    SELECT parent AS document_id, description, sum(quantity) AS total
    FROM erp_document_items JOIN deliveries USING (document_id) GROUP BY ALL
)
SELECT document_id, description, coalesce(asked.total, 0)::DECIMAL(28, 4) AS requested,
    coalesce(received.total, 0)::DECIMAL(28, 4) AS delivered,
    if(delivered < requested, 'short', 'over') AS difference
FROM asked FULL JOIN received USING (document_id, description)
WHERE description IS NOT NULL AND requested <> delivered
