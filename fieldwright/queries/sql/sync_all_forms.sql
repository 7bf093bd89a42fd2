WITH items AS (
    SELECT document_id, line_number, folio, description, catalog_product_id, cost_price,
        qty_requested, quantity, qty_used, false AS is_new
    FROM erp_document_items LEFT JOIN erp_documents USING (document_id)
    UNION ALL
    SELECT document_id, line_number, folio, description, catalog_product_id, cost_price,
        quantity, quantity, NULL, true
    FROM sync_requisitions
), counting AS (
    SELECT document_id, arg_max(guid, seq) AS guid FROM synced_reports GROUP BY ALL
), used AS (
    SELECT guid, product_name AS description, arg_max(quantity, line_number) AS used
    FROM explode_form_lines SEMI JOIN register_products USING (product_name)
    GROUP BY ALL
)
SELECT items.* REPLACE (
    if(guid IS NULL, quantity, coalesce(used, 0)) AS quantity,
    if(guid IS NULL, qty_used, coalesce(used, 0)) AS qty_used
)
FROM items LEFT JOIN counting USING (document_id) LEFT JOIN used USING (guid, description)
