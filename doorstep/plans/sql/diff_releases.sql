WITH entrances AS (
    SELECT * FROM reissued WHERE progressivo_accesso IS NOT NULL
    QUALIFY record_id
        = max(record_id) OVER (PARTITION BY codice_istat, progressivo_accesso, release_date)
)
SELECT codice_istat, progressivo_accesso,
    CASE WHEN o.row_id IS NULL THEN 'added'
        WHEN n.line_id IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
    CASE WHEN change_type = 'changed' THEN array_to_string([
        o.field_names[i] FOR i IN range(1, 19) IF o.field_values[i] IS DISTINCT FROM n.field_values[i]
    ], ',') END AS changed_fields,
    111000 * sqrt((o.longitude - n.longitude) ** 2 + (o.latitude - n.latitude) ** 2) AS moved_m
FROM (SELECT * FROM entrances WHERE row_id IS NOT NULL) o
FULL JOIN (SELECT * FROM entrances WHERE row_id IS NULL) n USING (codice_istat, progressivo_accesso)
WHERE o.field_values IS DISTINCT FROM n.field_values
