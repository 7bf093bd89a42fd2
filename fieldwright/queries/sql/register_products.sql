WITH first_mentions AS (
    SELECT product_name, unit, seq, line_number
    FROM explode_form_lines JOIN new_requisitions USING (guid)
    ANTI JOIN erp_products USING (product_name)
    QUALIFY row_number() OVER (PARTITION BY product_name ORDER BY seq, line_number) = 1
)
SELECT *, false AS is_new FROM erp_products
UNION ALL
SELECT (SELECT coalesce(max(product_id), 0) FROM erp_products)
        + row_number() OVER (ORDER BY seq, line_number),
    product_name, unit, unit, 1, 1, 1, 1, NULL, true
FROM first_mentions
