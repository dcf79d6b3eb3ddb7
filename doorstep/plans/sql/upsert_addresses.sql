SELECT * EXCLUDE (row_id, line_id, region_code, landed_at),
    CASE WHEN line_id IS NULL THEN 'kept'
        WHEN count(row_id) OVER entrance > 0 THEN 'updated' ELSE 'inserted' END AS merge_action
FROM (SELECT * FROM address_rows UNION ALL BY NAME SELECT * FROM address_reissues)
WHERE progressivo_accesso IS NOT NULL
WINDOW entrance AS (PARTITION BY progressivo_accesso)
QUALIFY row_number() OVER (entrance ORDER BY release_date DESC, line_id DESC, row_id DESC) = 1
