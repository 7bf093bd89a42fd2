SELECT guid, arg_min_null(consecutive, seq) AS consecutive, min(seq) AS seq, count(*) AS listings,
    row_number() OVER (ORDER BY min(seq)) AS position
FROM activity_feed
WHERE guid IS NOT NULL AND created_on BETWEEN TIMESTAMP '2019-09-05' AND TIMESTAMP '2019-09-12'
GROUP BY guid
