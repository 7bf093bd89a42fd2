SELECT document_id, line_number, catalog_product_id, cost_price AS old_cost_price,
    price_list AS cost_price, quantity::DECIMAL(20, 4) * price_list AS added_cost
FROM requisition_items JOIN erp_products p ON p.product_id = catalog_product_id
WHERE coalesce(cost_price, 0) = 0 AND price_list > 0
