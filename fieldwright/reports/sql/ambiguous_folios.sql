SELECT folio, count(*) AS documents, count(DISTINCT document_type_id) AS document_types,
    min(document_id) AS chosen_document_id,
    arg_min(document_type_id, document_id) AS chosen_type_id,
    min(document_id) FILTER (document_type_id = 40) AS first_requisition_id,
    first_requisition_id IS NOT NULL AND chosen_type_id <> 40 AS misdirected
FROM erp_documents
WHERE folio IS NOT NULL
GROUP BY folio
HAVING count(*) > 1
