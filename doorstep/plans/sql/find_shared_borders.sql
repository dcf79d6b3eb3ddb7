WITH owned AS (
    SELECT DISTINCT codice_istat, list_sort([[x1, y1], [x2, y2]]) AS segment,
        111000 * sqrt((x2 - x1) ** 2 + (y2 - y1) ** 2) AS metres
    FROM edges WHERE shape_id IS NOT NULL AND (x1 <> x2 OR y1 <> y2)
)
SELECT a.codice_istat AS istat_a, b.codice_istat AS istat_b,
    count(*) AS segment_count, sum(a.metres) AS border_m
FROM owned a JOIN owned b USING (segment) WHERE istat_a < istat_b GROUP BY ALL
