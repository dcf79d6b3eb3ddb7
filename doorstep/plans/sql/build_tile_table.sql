SELECT row_id, t.x // 4096 AS x, t.y // 4096 AS y, t.x % 4096 AS pixel_x, t.y % 4096 AS pixel_y,
    odonimo, civico, esponente, codice_istat, nome_comune, oob_distance_m, flagged AS out_of_bounds
FROM measured JOIN tiles t USING (longitude, latitude) LEFT JOIN smallest_names USING (codice_istat)
WHERE z = 26
