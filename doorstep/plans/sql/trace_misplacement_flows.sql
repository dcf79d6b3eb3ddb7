WITH RECURSIVE
neighbours AS (
    SELECT DISTINCT a.codice_istat, b.codice_istat AS found_istat
    FROM vertices a JOIN vertices b USING (x1, y1)
    WHERE a.codice_istat <> b.codice_istat AND a.shape_id IS NOT NULL AND b.shape_id IS NOT NULL
),
walks AS (
    SELECT *, 1 AS steps FROM neighbours
    UNION
    SELECT w.codice_istat, n.found_istat, steps + 1
    FROM walks w JOIN neighbours n ON w.found_istat = n.codice_istat WHERE steps < 5
)
SELECT codice_istat, found_istat, count(DISTINCT row_id) AS address_count, min(steps) AS hops
FROM measured JOIN covering USING (longitude, latitude)
LEFT JOIN walks USING (codice_istat, found_istat)
WHERE flagged GROUP BY ALL
