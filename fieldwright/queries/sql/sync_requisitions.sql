WITH catalog AS (
    SELECT * FROM register_products
    QUALIFY product_id = min(product_id) OVER (PARTITION BY product_name)
)
SELECT document_id, line_number, guid AS activity_guid, consecutive AS folio, contact_id,
    cost_center, is_emergency, product_name AS description, quantity,
    CASE WHEN has_pay_type THEN l.unit END AS pay_type, product_id AS catalog_product_id,
    coalesce(price_list, 0) AS cost_price
FROM new_requisitions JOIN explode_form_lines l USING (guid) JOIN catalog USING (product_name)
