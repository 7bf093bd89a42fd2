WITH numbers AS (
    SELECT DISTINCT try_cast(consecutive AS BIGINT) AS number
    FROM activity_feed
    WHERE regexp_full_match(consecutive, '[0-9]{1,18}')
)
SELECT *, gap_end - gap_start + 1 AS missing
FROM (
    SELECT number + 1 AS gap_start, lead(number) OVER (ORDER BY number) - 1 AS gap_end FROM numbers
)
WHERE gap_end >= gap_start
