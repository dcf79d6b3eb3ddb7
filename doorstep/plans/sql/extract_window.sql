SELECT row_id, codice_istat, odonimo, civico, esponente, longitude, latitude
FROM addresses WHERE longitude BETWEEN 12.55 AND 12.60 AND latitude BETWEEN 41.68 AND 41.72
