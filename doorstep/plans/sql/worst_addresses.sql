SELECT codice_istat,
    (row_number() OVER (PARTITION BY codice_istat ORDER BY round(offset_m, 6) DESC, row_id))::INT
        AS place,
    row_id, odonimo, civico, offset_m
FROM measured WHERE flagged AND mappable AND (longitude <> 0 OR latitude <> 0)
QUALIFY place <= 10
