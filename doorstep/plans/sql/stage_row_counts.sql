SELECT (SELECT count(*) FROM lookup) AS lookup_count,
    (SELECT count(*) FROM boundary_shapes) AS boundary_count,
    count(*) AS raw_count,
    count(*) FILTER (coord_x_comune || coord_y_comune IS NULL) AS missing_count,
    count(coord_x_comune || coord_y_comune) FILTER (NOT located) AS unreadable_count,
    count(*) FILTER (located) AS located_count,
    (SELECT count(*) FROM published) AS published_count,
    (SELECT count(*) FROM published WHERE out_of_bounds IS NULL) AS unchecked_count,
    (SELECT count(*) FROM published WHERE out_of_bounds) AS flagged_count
FROM addresses
