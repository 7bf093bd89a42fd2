SELECT product_id, trim(regexp_replace(lower(product_name), ' +', ' ', 'g'), ' ') AS clean_name,
    min(product_id) OVER same_name AS survivor_id,
    arg_min(price_list, product_id) OVER same_name AS survivor_price,
    (SELECT count(*) FROM erp_document_items WHERE catalog_product_id = p.product_id) AS items_moved
FROM erp_products p
WHERE clean_name <> ''
WINDOW same_name AS (PARTITION BY clean_name)
QUALIFY product_id <> survivor_id
