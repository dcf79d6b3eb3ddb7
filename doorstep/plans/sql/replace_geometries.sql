SELECT shape_id, codice_istat, nome_comune, patch_id, coalesce(p.geometry, s.geometry) AS geometry
FROM boundary_shapes s LEFT JOIN winning_patches p USING (codice_istat)
