SELECT dataset_id, release_date,
    try_strptime(regexp_extract(marker, '^[\s\pZ]*(\d{8})[\s\pZ]*$', 1), '%Y%m%d')::DATE
        AS marker_date,
    CASE WHEN stamp IS NOT NULL AND release_date IS NULL THEN 'bad_date'
        WHEN force_run THEN 'forced'
        WHEN release_date IS NULL THEN 'undated'
        WHEN marker_date IS NULL THEN 'no_marker'
        WHEN release_date > marker_date THEN 'newer'
        ELSE 'up_to_date' END AS reason,
    reason NOT IN ('bad_date', 'up_to_date') AS due
FROM (SELECT dataset_id FROM address_archives UNION SELECT dataset_id FROM release_markers)
LEFT JOIN release_markers USING (dataset_id)
LEFT JOIN (
    SELECT * FROM current_archives
    WHERE region_code = (SELECT arg_min(region_code, fetch_order) FROM region_codes)
) USING (dataset_id)
