SELECT * FROM (
    SELECT guid, line_number, document_id, product_name, quantity,
        CASE WHEN status = 'orphan' THEN 'orphan'
            WHEN status = 'superseded' THEN 'superseded'
            WHEN NOT EXISTS (SELECT 1 FROM erp_products p WHERE p.product_name = l.product_name)
                THEN 'not_in_catalog'
            WHEN line_number < max(line_number) OVER (PARTITION BY guid, product_name)
                THEN 'overwritten'
            WHEN NOT EXISTS (
                SELECT 1 FROM erp_document_items i
                WHERE i.document_id = r.document_id AND description = product_name
            ) THEN 'not_requested' END AS cause
    FROM match_usage_reports r JOIN explode_form_lines l USING (guid)
)
WHERE cause IS NOT NULL
