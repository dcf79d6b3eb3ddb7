SELECT codice_comune, codice_istat, nome_comune, progressivo_nazionale, codice_comunale, odonimo,
    dizione_lingua1, dizione_lingua2, progressivo_accesso, codice_comunale_accesso, civico,
    esponente, specificita, metrico, progressivo_snc, longitude, latitude, quota, metodo,
    st_aswkb(('POINT (' || longitude || ' ' || latitude || ')')::GEOMETRY) AS geometry,
    oob_distance_m, out_of_bounds,
    {xmin: longitude, ymin: latitude, xmax: longitude, ymax: latitude} AS bbox
FROM published
