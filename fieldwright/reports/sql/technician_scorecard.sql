WITH scores AS (
    SELECT coalesce(contact_id, 0) AS contact_id, count(DISTINCT document_id) AS requisitions,
        count(DISTINCT document_id) FILTER (is_emergency = 1) AS emergencies,
        count(DISTINCT cost_center) AS cost_centers,
        count(DISTINCT document_id) FILTER (qty_used IS NOT NULL) AS reported,
        coalesce(sum(qty_requested::DECIMAL(20, 4) * cost_price), 0) AS requested_cost
    FROM requisitions LEFT JOIN erp_document_items USING (document_id)
    GROUP BY 1
)
SELECT contact_id, contact_name, requisitions, emergencies, cost_centers, reported,
    reported / requisitions AS reported_share, requested_cost,
    rank() OVER (ORDER BY requested_cost DESC) AS cost_rank
FROM scores LEFT JOIN (SELECT DISTINCT * FROM erp_contacts) USING (contact_id)
