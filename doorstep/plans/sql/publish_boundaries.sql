SELECT shape_id, s.codice_istat, nome_comune,
    CASE WHEN TRY(st_geomfromwkb(s.geometry)) IS NOT NULL THEN s.geometry END AS geometry,
    CASE WHEN xmin IS NOT NULL THEN struct_pack(xmin, ymin, xmax, ymax) END AS bbox
FROM boundary_shapes s LEFT JOIN envelopes USING (shape_id)
