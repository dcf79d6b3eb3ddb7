SELECT row_id, codice_istat, flagged AS flag_before, c.offset_m >= 110 + 1e-6 AS flag_after
FROM measured
JOIN winning_patches USING (codice_istat)
JOIN checks c USING (codice_istat, patch_id, longitude, latitude)
WHERE codice_istat IN (SELECT codice_istat FROM boundary_shapes)
    AND flag_before IS DISTINCT FROM flag_after
