WITH spend AS (
    SELECT cost_center, description,
        sum(qty_requested::DECIMAL(20, 4) * cost_price) AS requested_cost
    FROM requisition_items
    WHERE cost_center IS NOT NULL AND description IS NOT NULL
    GROUP BY ALL
    HAVING requested_cost > 0
)
SELECT cost_center,
    row_number() OVER (PARTITION BY cost_center ORDER BY requested_cost DESC, description)::INTEGER
        AS place,
    description, requested_cost,
    requested_cost::DOUBLE / sum(requested_cost) OVER (PARTITION BY cost_center) AS cost_share
FROM spend
QUALIFY place <= 5
