WITH lines AS (
    SELECT *, coalesce(cost_center, '(none)') AS c, strftime(created_on, '%Y-%m') AS m
    FROM requisitions LEFT JOIN erp_document_items USING (document_id)
)
SELECT CASE grouping(c, m) WHEN 0 THEN 'month' WHEN 1 THEN 'center' ELSE 'all' END AS level,
    coalesce(c, '*') AS cost_center, coalesce(m, '*') AS month,
    count(DISTINCT document_id) AS requisitions,
    count(DISTINCT document_id) FILTER (is_emergency = 1) AS emergencies,
    coalesce(sum(qty_requested::DECIMAL(20, 4) * cost_price), 0) AS requested_cost,
    coalesce(sum(qty_used::DECIMAL(20, 4) * cost_price), 0) AS used_cost
FROM lines
GROUP BY ROLLUP (c, m)
HAVING count(*) > 0
