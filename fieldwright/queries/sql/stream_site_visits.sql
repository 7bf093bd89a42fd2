WITH pauses AS (
    SELECT location_guid, created_on,
        created_on - lag(created_on) OVER (PARTITION BY location_guid ORDER BY created_on) AS pause
    FROM first_listings
    WHERE location_guid IS NOT NULL AND created_on IS NOT NULL
), numbered AS (
    SELECT *,
        count(*) FILTER (pause > INTERVAL 30 MINUTES)
            OVER (PARTITION BY location_guid ORDER BY created_on) AS visit
    FROM pauses
)
SELECT location_guid, min(created_on) AS visit_start, max(created_on) AS visit_end,
    count(*) AS activities
FROM numbered
GROUP BY location_guid, visit
