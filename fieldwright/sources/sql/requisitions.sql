-- Requisition headers with their extension row, if any.
SELECT * FROM erp_documents LEFT JOIN erp_document_ext USING (document_id)
WHERE document_type_id = 40
