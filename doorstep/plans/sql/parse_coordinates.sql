SELECT row_id,
    CASE WHEN located THEN 'located'
        WHEN coord_x_comune IS NULL OR coord_y_comune IS NULL THEN 'missing'
        ELSE 'unreadable' END AS status,
    longitude, latitude,
    st_aswkb(('POINT (' || longitude || ' ' || latitude || ')')::GEOMETRY) AS geometry
FROM addresses
