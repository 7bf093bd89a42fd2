WITH emergencies AS (
    SELECT cost_center, created_on, max(document_id) AS id
    FROM requisitions WHERE is_emergency = 1 GROUP BY ALL
)
SELECT event_id, s.cost_center, date_doc_delivery, id AS emergency_document_id,
    (epoch_us(date_doc_delivery) - epoch_us(created_on)) / 3.6e9 AS hours_since
FROM service_events s
ASOF LEFT JOIN emergencies e ON e.cost_center = s.cost_center AND created_on <= date_doc_delivery
