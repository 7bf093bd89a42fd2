WITH numbered AS (
    SELECT regexp_extract(folio, '^ *[A-Za-z]?-?0*([0-9]+) *$', 1) AS number,
        min(document_id) AS document_id, arg_min(folio, document_id) AS folio
    FROM requisitions
    WHERE number <> ''
    GROUP BY ALL
)
SELECT r.guid, parent_folio, n.document_id, folio, count(DISTINCT product_name) AS products,
    count(DISTINCT description) AS requested_products
FROM match_usage_reports r
JOIN numbered n ON number = regexp_extract(parent_folio, '^ *[A-Za-z]?-?0*([0-9]+) *$', 1)
LEFT JOIN explode_form_lines l ON l.guid = r.guid
LEFT JOIN erp_document_items i ON i.document_id = n.document_id AND description = product_name
WHERE status = 'orphan'
GROUP BY ALL
