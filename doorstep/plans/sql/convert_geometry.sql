SELECT shape_id, polygon_no::INT AS polygon_no, ring_no::INT AS ring_no,
    vertex_no::INT AS vertex_no, x1 AS longitude, y1 AS latitude
FROM vertices WHERE shape_id IS NOT NULL
