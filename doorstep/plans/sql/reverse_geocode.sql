WITH nearest AS (
    SELECT l.line_id, a.row_id, a.codice_istat, a.odonimo, a.civico,
        111000 * sqrt((l.longitude - a.longitude) ** 2 + (l.latitude - a.latitude) ** 2) AS distance_m
    FROM lines l JOIN addresses a
        ON a.longitude BETWEEN l.longitude - 0.003 AND l.longitude + 0.003
    WHERE l.mappable AND a.mappable AND distance_m < 250 + 1e-6
    QUALIFY distance_m < min(distance_m) OVER (PARTITION BY l.line_id) + 1e-6
)
SELECT * FROM (SELECT line_id FROM lines WHERE mappable) LEFT JOIN nearest USING (line_id)
QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY row_id) = 1
