SELECT row_id, codice_istat, offset_m,
    111000 * min(sqrt((px - t * dx) ** 2 + (py - t * dy) ** 2)) AS ground_m,
    ground_m >= 110 + 1e-6 AS still_flagged
FROM (
    SELECT row_id, codice_istat, offset_m, cos(radians(latitude)) AS shrink,
        (x2 - x1) * shrink AS dx, y2 - y1 AS dy, (longitude - x1) * shrink AS px, latitude - y1 AS py,
        least(1, greatest(0, (px * dx + py * dy) / nullif(dx * dx + dy * dy, 0))) AS t
    FROM measured JOIN edges USING (codice_istat)
    WHERE flagged AND mappable AND shape_id IS NOT NULL
)
GROUP BY row_id, codice_istat, offset_m
