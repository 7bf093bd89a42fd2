WITH copies AS (
    SELECT document_id, activity_guid,
        min(document_id) OVER (PARTITION BY activity_guid) AS kept_document_id
    FROM requisitions
    WHERE activity_guid IS NOT NULL
), contents AS (
    SELECT document_id,
        list((line_number, description, qty_requested) ORDER BY line_number) AS lines
    FROM erp_document_items
    GROUP BY ALL
)
SELECT copies.*, coalesce(len(own.lines), 0) AS item_rows,
    own.lines IS NOT DISTINCT FROM kept.lines AS same_lines
FROM copies
LEFT JOIN contents own ON own.document_id = copies.document_id
LEFT JOIN contents kept ON kept.document_id = kept_document_id
WHERE copies.document_id <> kept_document_id
