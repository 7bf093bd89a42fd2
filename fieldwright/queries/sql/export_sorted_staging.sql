SELECT guid, row_number() OVER (ORDER BY fecha, hora, guid) AS position, fecha, hora, technician
FROM staging_verdicts
WHERE reason IS NULL
