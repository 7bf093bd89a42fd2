-- The items of requisitions, with their document's time and cost centre.
SELECT i.*, created_on, cost_center FROM erp_document_items i JOIN requisitions USING (document_id)
