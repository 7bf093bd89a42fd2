SELECT description, count(*) AS lines, sum(qty_requested)::DECIMAL(28, 4) AS requested,
    sum(qty_used)::DECIMAL(28, 4) AS used,
    count(*) FILTER (qty_used = 0 AND qty_requested > 0) AS unused_lines,
    count(*) FILTER (qty_used > qty_requested) AS overused_lines,
    used::DOUBLE / nullif(requested, 0)::DOUBLE AS use_rate,
    sum((qty_requested - qty_used)::DECIMAL(20, 4) * coalesce(cost_price, 0)) AS surplus_cost
FROM requisition_items
WHERE description IS NOT NULL AND qty_requested IS NOT NULL AND qty_used IS NOT NULL
GROUP BY description
