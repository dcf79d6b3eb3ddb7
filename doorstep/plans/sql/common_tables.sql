WITH RECURSIVE
-- The first release and the distinct reissued lines, with their text read.
texts AS (
    SELECT *,
        regexp_extract(replace(coord_x_comune, ',', '.'), decimal_pattern, 1) AS x_text,
        regexp_extract(replace(coord_y_comune, ',', '.'), decimal_pattern, 1) AS y_text
    FROM (
        SELECT *, '^[\s\v]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\s\v]*$' AS decimal_pattern
        FROM (SELECT * FROM address_rows UNION ALL BY NAME SELECT DISTINCT * FROM address_reissues)
    )
),
records AS (
    SELECT * EXCLUDE (decimal_pattern, x_text, y_text),
        coalesce(row_id, line_id) AS record_id,
        coalesce(isfinite(TRY(x_text::DOUBLE)) AND isfinite(TRY(y_text::DOUBLE)), false) AS located,
        CASE WHEN located THEN TRY(x_text::DOUBLE) END AS longitude,
        CASE WHEN located THEN TRY(y_text::DOUBLE) END AS latitude,
        located AND abs(longitude) <= 180 AND abs(latitude) <= 90 AS mappable,
        TRY(regexp_extract(civico, '^[\s\v\x{85}\pZ]*(\d{1,9})[\s\v\x{85}\pZ]*$', 1)::BIGINT)
            AS house_number,
        nullif(trim(regexp_replace(upper(nfc_normalize(odonimo)), '[\s\v\x{85}\pZ]+', ' ', 'g')), '')
            .replace('ẞ', 'SS') AS street_key,
        [
            codice_comune, codice_istat, progressivo_nazionale, codice_comunale, odonimo,
            dizione_lingua1, dizione_lingua2, progressivo_accesso, codice_comunale_accesso, civico,
            esponente, specificita, metrico, progressivo_snc, coord_x_comune, coord_y_comune,
            quota, metodo
        ] AS field_values,
        [
            'codice_comune', 'codice_istat', 'progressivo_nazionale', 'codice_comunale', 'odonimo',
            'dizione_lingua1', 'dizione_lingua2', 'progressivo_accesso', 'codice_comunale_accesso',
            'civico', 'esponente', 'specificita', 'metrico', 'progressivo_snc', 'coord_x_comune',
            'coord_y_comune', 'quota', 'metodo'
        ] AS field_names
    FROM texts
),
addresses AS (SELECT * FROM records WHERE row_id IS NOT NULL),
lines AS (SELECT * FROM records WHERE line_id IS NOT NULL),
-- For each code that was sent again: its first rows and the lines of its latest release.
reissued AS (
    SELECT * FROM records
    WHERE codice_istat IN (SELECT codice_istat FROM lines)
    QUALIFY row_id IS NOT NULL OR release_date = max(release_date) OVER (PARTITION BY codice_istat)
),
lookup AS (
    SELECT CASE WHEN length(code) < 6 THEN lpad(code, 6, '0') ELSE code END AS codice_istat,
        name AS nome_comune
    FROM (
        SELECT '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$' AS outer_space,
            regexp_replace(codice_numerico, outer_space, '', 'g') AS code,
            regexp_replace(denominazione, outer_space, '', 'g') AS name
        FROM municipality_rows
    )
    WHERE code <> '' AND name <> ''
),
smallest_names AS (SELECT codice_istat, min(nome_comune) AS nome_comune FROM lookup GROUP BY ALL),
-- The rings of all boundaries and patches, read from their WKT.
polygons AS (
    SELECT shape_id, patch_id, codice_istat,
        unnest(parts) AS polygon, generate_subscripts(parts, 1) - 1 AS polygon_no
    FROM (
        SELECT *, string_split(TRY(st_astext(st_geomfromwkb(geometry))), ')), ((') AS parts
        FROM (SELECT * FROM boundary_shapes UNION BY NAME SELECT * FROM boundary_patches)
    )
),
rings AS (
    SELECT * EXCLUDE (polygon, parts),
        regexp_extract_all(unnest(parts), '[-\d.e+]+ [-\d.e+]+') AS ring,
        generate_subscripts(parts, 1) - 1 AS ring_no
    FROM (SELECT *, string_split(polygon, '), (') AS parts FROM polygons)
),
vertices AS (
    SELECT * EXCLUDE (vertex),
        split_part(vertex, ' ', 1)::DOUBLE AS x1, split_part(vertex, ' ', 2)::DOUBLE AS y1
    FROM (
        SELECT * EXCLUDE (ring), unnest(ring) AS vertex, generate_subscripts(ring, 1) - 1 AS vertex_no
        FROM rings
    )
),
edges AS (
    SELECT *,
        coalesce(lead(x1) OVER ring, first_value(x1) OVER ring) AS x2,
        coalesce(lead(y1) OVER ring, first_value(y1) OVER ring) AS y2
    FROM vertices
    WINDOW ring AS (PARTITION BY shape_id, patch_id, polygon_no, ring_no ORDER BY vertex_no)
),
envelopes AS (
    SELECT shape_id, codice_istat, min(x1) AS xmin, min(y1) AS ymin, max(x1) AS xmax, max(y1) AS ymax
    FROM vertices WHERE shape_id IS NOT NULL GROUP BY ALL
),
winning_patches AS (
    SELECT * FROM boundary_patches
    WHERE patch_id IN (SELECT patch_id FROM vertices)
    QUALIFY row_number() OVER (PARTITION BY codice_istat ORDER BY issued_at DESC, patch_id DESC) = 1
),
-- Each point against every edge of its own code, and of each code whose envelope holds it.
claims AS (
    SELECT codice_istat, longitude, latitude FROM records WHERE located
    UNION
    SELECT e.codice_istat, longitude, latitude
    FROM addresses JOIN envelopes e
        ON longitude BETWEEN xmin - 1e-9 AND xmax + 1e-9
        AND latitude BETWEEN ymin - 1e-9 AND ymax + 1e-9
),
checks AS (
    SELECT codice_istat, longitude, latitude, shape_id, patch_id,
        min(metres) >= 1e-6 AND count_if(crossed) % 2 = 1 AS inside,
        CASE WHEN min(metres) < 1e-6 OR inside THEN 0 ELSE min(metres) END AS offset_m
    FROM (
        SELECT *, x2 - x1 AS dx, y2 - y1 AS dy, longitude - x1 AS px, latitude - y1 AS py,
            least(1, greatest(0, (px * dx + py * dy) / nullif(dx * dx + dy * dy, 0))) AS t,
            111000 * sqrt((px - t * dx) ** 2 + (py - t * dy) ** 2) AS metres,
            (y1 > latitude) <> (y2 > latitude) AND px < py * dx / dy AS crossed
        FROM claims JOIN edges USING (codice_istat)
    )
    GROUP BY codice_istat, longitude, latitude, shape_id, patch_id
),
offsets AS (
    SELECT codice_istat, longitude, latitude, bool_or(inside) AS inside, min(offset_m) AS offset_m
    FROM checks WHERE shape_id IS NOT NULL GROUP BY ALL
),
measured_records AS (
    SELECT *, offset_m >= 110 + 1e-6 AS flagged,
        CASE WHEN NOT inside THEN round(offset_m, 2) END AS oob_distance_m
    FROM records LEFT JOIN offsets USING (codice_istat, longitude, latitude)
),
measured AS (SELECT * FROM measured_records WHERE row_id IS NOT NULL),
covering AS (
    SELECT longitude, latitude, min(codice_istat) AS found_istat, count(*) AS found_count
    FROM offsets WHERE offset_m = 0 GROUP BY ALL
),
validated AS (
    SELECT *, offset_m >= 110 + 1e-6 AS out_of_bounds,
        CASE WHEN NOT inside THEN round(offset_m, 2) END AS oob_distance_m
    FROM addresses
    LEFT JOIN (SELECT codice_istat, shape_id FROM boundary_shapes) USING (codice_istat)
    LEFT JOIN checks USING (codice_istat, shape_id, longitude, latitude)
    WHERE located
),
published AS (SELECT * FROM validated LEFT JOIN lookup USING (codice_istat)),
-- Each mappable point's tile at every zoom.
tiles AS (
    SELECT *,
        least(2 ** z - 1, floor((longitude + 180) / 360 * 2 ** z))::INT AS x,
        greatest(0, least(2 ** z - 1, floor((1 - asinh(tan(radians(latitude))) / pi()) / 2 * 2 ** z)))
            ::INT AS y
    FROM (SELECT DISTINCT longitude, latitude, unnest(range(27))::INT AS z FROM records WHERE mappable)
),
-- Each point's Hilbert key. At every level, `shape` lists the quadrants (2 * east + north) in the
-- order in which the curve visits them; the first and last quadrant hold a reflected copy of it.
hilbert_walk AS (
    SELECT DISTINCT longitude, latitude, 15 AS level, [0, 1, 3, 2] AS shape, 0::BIGINT AS hilbert_key,
        greatest(0, least(65535, floor((longitude + 180) / 360 * 65536)))::INT AS x,
        greatest(0, least(65535, floor((latitude + 90) / 180 * 65536)))::INT AS y
    FROM addresses WHERE located
    UNION ALL
    SELECT longitude, latitude, level - 1,
        CASE place WHEN 1 THEN list_select(shape, [1, 4, 3, 2])
            WHEN 4 THEN list_select(shape, [3, 2, 1, 4]) ELSE shape END,
        4 * hilbert_key + place - 1, x, y
    FROM (
        SELECT *, list_position(shape, 2 * ((x >> level) & 1) + ((y >> level) & 1)) AS place
        FROM hilbert_walk WHERE level >= 0
    )
),
keyed AS (
    SELECT row_id, hilbert_key FROM addresses JOIN hilbert_walk USING (longitude, latitude)
    WHERE level = -1
),
stamped AS (
    SELECT *,
        regexp_extract_all(content[-65536:]::VARCHAR, 'INDIR_\w+_(\d{8})\.csv', 1)[-1] AS stamp,
        try_strptime(stamp, '%Y%m%d')::DATE AS release_date
    FROM address_archives
),
current_archives AS (
    SELECT * FROM stamped WHERE content IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY dataset_id, region_code ORDER BY fetched_at DESC, archive_id DESC
    ) = 1
)
