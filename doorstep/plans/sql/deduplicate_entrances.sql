SELECT row_id, progressivo_accesso, codice_istat, count(*) OVER copies AS copy_count,
    count(DISTINCT field_values) OVER copies > 1 AS conflicting
FROM addresses
WINDOW copies AS (
    PARTITION BY progressivo_accesso, CASE WHEN progressivo_accesso IS NULL THEN row_id END
)
QUALIFY row_number() OVER (copies ORDER BY located DESC, row_id DESC) = 1
