WITH observed AS (
    SELECT *, struct_pack(codice_istat, odonimo, civico, esponente, longitude, latitude) AS state
    FROM records WHERE progressivo_accesso IS NOT NULL
    QUALIFY record_id = max(record_id) OVER (PARTITION BY progressivo_accesso, release_date)
),
versions AS (
    SELECT * FROM observed
    QUALIFY state IS DISTINCT FROM
        lag(state) OVER (PARTITION BY progressivo_accesso ORDER BY release_date NULLS FIRST)
)
SELECT progressivo_accesso, (row_number() OVER in_time)::INT AS version_no, state.*,
    release_date AS valid_from, lead(release_date) OVER in_time AS valid_to
FROM versions
WINDOW in_time AS (PARTITION BY progressivo_accesso ORDER BY release_date NULLS FIRST)
