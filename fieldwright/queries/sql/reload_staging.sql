SELECT guid, fecha, hora, area, technician, maintenance_type, priority
FROM staging_verdicts
WHERE reason IS NULL AND created_on BETWEEN TIMESTAMP '2019-09-09' AND TIMESTAMP '2019-10-01'
