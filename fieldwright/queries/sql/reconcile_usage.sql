WITH used AS (
    SELECT guid, product_name, arg_max(quantity, line_number) AS used
    FROM explode_form_lines SEMI JOIN erp_products USING (product_name)
    GROUP BY ALL
)
SELECT i.document_id, line_number, description, qty_requested,
    if(r.guid IS NULL, quantity, coalesce(used, 0)) AS quantity,
    if(r.guid IS NULL, qty_used, coalesce(used, 0)) AS qty_used, r.guid AS report_guid
FROM erp_document_items i
LEFT JOIN match_usage_reports r ON r.document_id = i.document_id AND status = 'current'
LEFT JOIN used u ON u.guid = r.guid AND product_name = description
