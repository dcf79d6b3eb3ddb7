SELECT CASE WHEN line_id IS NULL THEN 'first' ELSE 'reissue' END AS origin, record_id AS origin_id,
    release_date, codice_istat, progressivo_accesso, longitude, latitude, flagged AS out_of_bounds
FROM measured_records
WHERE line_id IS NULL OR codice_istat IS NOT NULL
QUALIFY located
    AND release_date IS NOT DISTINCT FROM max(release_date) OVER (PARTITION BY codice_istat)
