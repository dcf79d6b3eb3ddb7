SELECT dataset_id,
    CASE WHEN missing IS NULL THEN 'regional'
        WHEN archive_id IS NOT NULL THEN 'national' ELSE 'none' END AS source_set,
    coalesce(missing, '') AS missing_regions,
    coalesce(CASE WHEN missing IS NULL THEN regional END, archive_id::VARCHAR, '') AS archive_ids
FROM (
    SELECT dataset_id, string_agg(archive_id, ',' ORDER BY fetch_order) AS regional,
        string_agg(region_code, ',' ORDER BY fetch_order) FILTER (archive_id IS NULL) AS missing
    FROM (
        SELECT DISTINCT dataset_id, unnest((SELECT list(r) FROM region_codes r), recursive := true)
        FROM address_archives
    )
    LEFT JOIN current_archives USING (dataset_id, region_code)
    GROUP BY dataset_id
)
LEFT JOIN (SELECT * FROM current_archives WHERE region_code = 'ITA') USING (dataset_id)
