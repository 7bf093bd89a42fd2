WITH amounts AS (
    SELECT *, round(quantity::DECIMAL(20, 4) * cost_price, 2) AS amount FROM erp_document_items
)
SELECT document_id, count(line_number) AS lines,
    count(line_number) FILTER (coalesce(cost_price, 0) = 0) AS unpriced_lines,
    coalesce(sum(amount), 0) AS net_cost, coalesce(sum(round(amount * tax_perc, 2)), 0) AS tax,
    net_cost + tax AS gross_cost
FROM requisitions LEFT JOIN amounts USING (document_id)
GROUP BY document_id
