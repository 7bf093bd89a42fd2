-- Each guid's earliest feed row, and its number of rows.
SELECT *, count(*) OVER (PARTITION BY guid) AS listings
FROM activity_feed
WHERE guid IS NOT NULL
QUALIFY seq = min(seq) OVER (PARTITION BY guid)
