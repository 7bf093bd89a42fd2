WITH missing AS (
    SELECT document_id, line_number, product_name, quantity,
        CASE WHEN has_pay_type THEN unit END AS pay_type
    FROM requisitions
    JOIN judged_activities a ON a.guid = activity_guid
    JOIN explode_form_lines USING (guid, kind)
    ANTI JOIN erp_document_items USING (document_id, line_number)
    WHERE status = 'valid' AND kind = 'requisition'
), catalog AS (
    SELECT product_name, min(product_id) AS id, arg_min_null(price_list, product_id) AS price
    FROM erp_products GROUP BY ALL
    UNION ALL
    SELECT product_name,
        (SELECT coalesce(max(product_id), 0) FROM erp_products)
            + row_number() OVER (ORDER BY min((document_id, line_number))),
        NULL
    FROM missing ANTI JOIN erp_products USING (product_name)
    GROUP BY product_name
)
SELECT document_id, line_number, product_name AS description, quantity, quantity AS qty_requested,
    pay_type, id AS catalog_product_id, coalesce(price, 0) AS cost_price, 1 AS must_be_delivered,
    5 AS tax_type_id, 0.16::DECIMAL(18, 4) AS tax_perc, 0::BIGINT AS product_id,
    0::DECIMAL(18, 4) AS discount_perc, 0::DECIMAL(18, 4) AS unit_price, 0::DECIMAL(18, 4) AS total
FROM missing JOIN catalog USING (product_name)
