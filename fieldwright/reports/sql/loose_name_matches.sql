WITH typed AS (
    SELECT 'contact' AS lookup, slots[4] AS name, count(*) AS mentions
    FROM first_payloads JOIN form_catalog USING (form_guid)
    WHERE kind = 'requisition' GROUP BY ALL
    UNION ALL
    SELECT 'product', product_name, count(*) FROM explode_form_lines
    WHERE kind = 'requisition' GROUP BY ALL
), known AS (
    SELECT 'contact' AS lookup, contact_name AS name, contact_id AS id FROM erp_contacts
    UNION ALL SELECT 'product', product_name, product_id FROM erp_products
)
SELECT t.lookup, t.name, mentions, min(id) FILTER (k.name = t.name) AS exact_id, min(id) AS loose_id
FROM typed t
JOIN known k ON k.lookup = t.lookup AND lower(rtrim(k.name, ' ')) = lower(rtrim(t.name, ' '))
GROUP BY ALL
HAVING loose_id IS DISTINCT FROM exact_id
