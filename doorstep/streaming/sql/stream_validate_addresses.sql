SELECT line_id, release_date, codice_istat, nome_comune, longitude, latitude, oob_distance_m,
    flagged AS out_of_bounds
FROM measured_records LEFT JOIN smallest_names USING (codice_istat)
WHERE located AND line_id IS NOT NULL
