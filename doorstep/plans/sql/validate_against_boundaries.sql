SELECT row_id, shape_id, codice_istat, oob_distance_m, out_of_bounds FROM validated
