WITH reports AS (
    SELECT document_id, guid, polled_at,
        row_number() OVER (PARTITION BY document_id ORDER BY seq) AS version
    FROM match_usage_reports JOIN first_listings USING (guid, seq)
), used AS (
    SELECT guid, product_name AS description, arg_max(quantity, line_number) AS used
    FROM explode_form_lines SEMI JOIN erp_products USING (product_name)
    GROUP BY ALL
), versions AS (
    SELECT document_id, line_number, version::INTEGER AS version, guid AS report_guid,
        coalesce(used, 0) AS quantity, coalesce(used, 0) AS qty_used, polled_at AS valid_from
    FROM erp_document_items JOIN reports USING (document_id)
    LEFT JOIN used USING (guid, description)
    UNION ALL
    SELECT document_id, line_number, 0, NULL, quantity, qty_used, NULL
    FROM erp_document_items SEMI JOIN reports USING (document_id)
)
SELECT *, lead(valid_from) OVER (PARTITION BY document_id, line_number ORDER BY version) AS valid_to
FROM versions
