WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY description) AS baskets
    FROM (
        SELECT DISTINCT document_id, description FROM requisition_items
        WHERE description IS NOT NULL
    )
)
SELECT a.description AS product_a, b.description AS product_b, count(*) AS together,
    a.baskets AS baskets_a, b.baskets AS baskets_b,
    count(*) * (SELECT count(DISTINCT document_id) FROM members) / (a.baskets * b.baskets) AS lift
FROM members a JOIN members b ON a.document_id = b.document_id AND a.description < b.description
GROUP BY a.description, b.description, a.baskets, b.baskets
HAVING count(*) >= 3
