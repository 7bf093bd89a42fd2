WITH staged AS (
    SELECT lower(trim(area, ' ')) AS a, lower(trim(maintenance_type, ' ')) AS t, priority
    FROM staging_verdicts
    WHERE reason IS NULL
)
SELECT ['pair', 'area', 'type', 'all'][grouping(a, t) + 1] AS level, coalesce(a, '*') AS area,
    coalesce(t, '*') AS maintenance_type, count(*) AS activities,
    count(*) FILTER (priority = 'P1') AS p1, count(*) FILTER (priority = 'P2') AS p2,
    count(*) FILTER (priority = 'P3') AS p3, count(*) FILTER (priority = 'P4') AS p4,
    activities - p1 - p2 - p3 - p4 AS no_priority
FROM staged
GROUP BY CUBE (a, t)
HAVING count(*) > 0
